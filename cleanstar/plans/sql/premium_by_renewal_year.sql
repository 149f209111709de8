WITH c AS (SELECT CASE WHEN trim(CASE WHEN Date_last_renewal IS NULL OR lower(Date_last_renewal) IN ('', 'nan', 'nat', 'none', 'null') THEN NULL ELSE strftime(coalesce(CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END), '%Y-%m-%d') END, ' ') = '' THEN NULL ELSE CASE WHEN Date_last_renewal IS NULL OR lower(Date_last_renewal) IN ('', 'nan', 'nat', 'none', 'null') THEN NULL ELSE strftime(coalesce(CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(Date_last_renewal, '(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})', 'i') AND regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(Date_last_renewal, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END), '%Y-%m-%d') END END AS r, CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS p FROM motor_policies)
SELECT CAST(substr(r, 1, 4) AS INTEGER) AS renewal_year, CAST(count(*) AS BIGINT) AS policies,
CAST(count(*) FILTER (WHERE p IS NOT NULL AND NOT isnan(p)) AS BIGINT) AS premium_rows,
CAST(sum(CASE WHEN p IS NOT NULL AND NOT isnan(p) THEN CAST(CAST(p AS VARCHAR) AS DECIMAL(20,2)) END) AS DECIMAL(20,2)) AS premium_total
FROM c GROUP BY 1
