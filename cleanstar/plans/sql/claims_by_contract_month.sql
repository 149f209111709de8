WITH fact AS (SELECT CAST(CASE WHEN Date_start_contract IS NULL OR lower(Date_start_contract) IN ('', 'nan', 'nat', 'none', 'null') THEN NULL ELSE strftime(coalesce(CASE WHEN regexp_full_match(Date_start_contract, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}', 'i') AND regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]', 'i') AND regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_start_contract, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_start_contract, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_start_contract, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_start_contract, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_start_contract, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_start_contract, '(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})', 'i') AND regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_start_contract, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END), '%Y-%m-%d') END AS DATE) AS Date_start_contract, CAST(Distribution_channel AS SMALLINT) AS Distribution_channel,
CAST(Lapse AS SMALLINT) AS Lapse, CAST(Type_risk AS SMALLINT) AS Type_risk, CASE WHEN isnan(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END) THEN NULL ELSE CAST(CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS VARCHAR) AS DECIMAL(10,2)) END AS Premium,
CASE WHEN isnan(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END) THEN NULL ELSE CAST(CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS VARCHAR) AS DECIMAL(10,2)) END AS Cost_claims_current_year, CAST(CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) END AS SMALLINT) AS N_claims_current_year
FROM motor_policies) SELECT CAST(date_trunc('month', Date_start_contract) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS policies,
CAST(sum(Premium) AS DECIMAL(20,2)) AS premium, CAST(sum(Cost_claims_current_year) AS DECIMAL(20,2)) AS claims_cost,
CAST(sum(N_claims_current_year) AS BIGINT) AS claims, CAST(sum(Lapse) AS BIGINT) AS lapses FROM fact GROUP BY 1
