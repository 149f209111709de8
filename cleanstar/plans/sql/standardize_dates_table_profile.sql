WITH texts AS (SELECT DISTINCT raw FROM (SELECT Date_start_contract AS raw FROM motor_policies UNION SELECT Date_last_renewal AS raw FROM motor_policies UNION SELECT Date_next_renewal AS raw FROM motor_policies UNION SELECT Date_birth AS raw FROM motor_policies UNION SELECT Date_driving_licence AS raw FROM motor_policies UNION SELECT Date_lapse AS raw FROM motor_policies UNION SELECT Updated_by AS raw FROM motor_policies) WHERE raw IS NOT NULL), parsed AS (SELECT raw, CASE WHEN raw IS NULL OR lower(raw) IN ('', 'nan', 'nat', 'none', 'null') THEN NULL ELSE strftime(coalesce(CASE WHEN regexp_full_match(raw, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}', 'i') AND regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]', 'i') AND regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]) +(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})', 'i') AND regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})', 'i') AND regexp_extract(raw, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(raw, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^([0-9]{4})/(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})', 'i') AND regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])-(0?[1-9]|1[0-2])-([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})', 'i') AND regexp_extract(raw, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 1, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])-([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})', 'i') AND regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])', 'i') AND regexp_extract(raw, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 1, 'i') || '-' || lpad(CAST(CAST(regexp_extract(raw, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 2, 'i') AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^([0-9]{4})\.(0?[1-9]|1[0-2])\.(0?[1-9]|[12][0-9]|3[01])$', 3, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(raw, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})', 'i') AND regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})', 'i') AND regexp_extract(raw, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 1, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(january|february|march|april|may|june|july|august|september|october|november|december) +(0?[1-9]|[12][0-9]|3[01]) +([0-9]{4})$', 2, 'i'), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(raw, '(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})', 'i') AND regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') <> '0000' THEN try_strptime(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 3, 'i') || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 2, 'i'), 1, 3))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(raw, '^(0?[1-9]|[12][0-9]|3[01]) +(january|february|march|april|may|june|july|august|september|october|november|december) +([0-9]{4})$', 1, 'i'), 2, '0'), '%Y-%m-%d') END), '%Y-%m-%d') END AS iso FROM texts) SELECT m.ID, p_Date_start_contract.iso AS Date_start_contract, p_Date_last_renewal.iso AS Date_last_renewal, p_Date_next_renewal.iso AS Date_next_renewal, p_Date_birth.iso AS Date_birth, p_Date_driving_licence.iso AS Date_driving_licence, m.Distribution_channel, m.Seniority, m.Policies_in_force, m.Max_policies, m.Max_products, m.Lapse, p_Date_lapse.iso AS Date_lapse, m.Payment, m.Premium, m.Cost_claims_year, m.N_claims_year, m.N_claims_history, m.R_Claims_history, m.Type_risk, m.Area, m.Second_driver, m.Year_matriculation, m.Power, m.Cylinder_capacity, m.Value_vehicle, m.N_doors, m.Type_fuel, m.Length, m.Weight, p_Updated_by.iso AS Updated_by, strftime(m.Ingest_ts, '%Y-%m-%d') AS Ingest_ts FROM motor_policies m LEFT JOIN parsed p_Date_start_contract ON p_Date_start_contract.raw = m.Date_start_contract LEFT JOIN parsed p_Date_last_renewal ON p_Date_last_renewal.raw = m.Date_last_renewal LEFT JOIN parsed p_Date_next_renewal ON p_Date_next_renewal.raw = m.Date_next_renewal LEFT JOIN parsed p_Date_birth ON p_Date_birth.raw = m.Date_birth LEFT JOIN parsed p_Date_driving_licence ON p_Date_driving_licence.raw = m.Date_driving_licence LEFT JOIN parsed p_Date_lapse ON p_Date_lapse.raw = m.Date_lapse LEFT JOIN parsed p_Updated_by ON p_Updated_by.raw = m.Updated_by
