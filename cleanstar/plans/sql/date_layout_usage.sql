WITH v AS (SELECT 'Date_start_contract' AS column_name, Date_start_contract AS raw_value FROM motor_policies UNION ALL SELECT 'Date_last_renewal' AS column_name, Date_last_renewal AS raw_value FROM motor_policies UNION ALL SELECT 'Date_next_renewal' AS column_name, Date_next_renewal AS raw_value FROM motor_policies UNION ALL SELECT 'Date_birth' AS column_name, Date_birth AS raw_value FROM motor_policies UNION ALL SELECT 'Date_driving_licence' AS column_name, Date_driving_licence AS raw_value FROM motor_policies UNION ALL SELECT 'Date_lapse' AS column_name, Date_lapse AS raw_value FROM motor_policies), c AS (SELECT column_name, raw_value, count(*) AS n FROM v GROUP BY ALL),
o AS (SELECT column_name, n, CASE WHEN raw_value IS NULL THEN 'null' WHEN lower(raw_value) IN ('', 'nan', 'nat', 'none', 'null') THEN 'token'
ELSE coalesce('layout_' || CAST(CASE WHEN (CASE WHEN regexp_full_match(raw_value, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}', 'i') AND regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 3, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 1 WHEN (CASE WHEN regexp_full_match(raw_value, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]', 'i') AND regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 3, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 2 WHEN (CASE WHEN regexp_full_match(raw_value, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 3 WHEN (CASE WHEN regexp_full_match(raw_value, '(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 4 WHEN (CASE WHEN regexp_full_match(raw_value, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 5 WHEN (CASE WHEN regexp_full_match(raw_value, '([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(raw_value, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 6 WHEN (CASE WHEN regexp_full_match(raw_value, '(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 7 WHEN (CASE WHEN regexp_full_match(raw_value, '(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 8 WHEN (CASE WHEN regexp_full_match(raw_value, '(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 9 WHEN (CASE WHEN regexp_full_match(raw_value, '([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(raw_value, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw_value, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 10 WHEN (CASE WHEN regexp_full_match(raw_value, '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw_value, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 11 WHEN (CASE WHEN regexp_full_match(raw_value, '(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 12 WHEN (CASE WHEN regexp_full_match(raw_value, '(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw_value, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 13 WHEN (CASE WHEN regexp_full_match(raw_value, '(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})', 'i') AND regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END) IS NOT NULL THEN 14 END AS VARCHAR), 'unreadable') END AS outcome FROM c)
SELECT column_name, outcome, CAST(sum(n) AS BIGINT) AS row_count FROM o GROUP BY ALL
