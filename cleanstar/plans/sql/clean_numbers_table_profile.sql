SELECT ID, Date_start_contract, Date_last_renewal, Date_next_renewal, Date_birth, Date_driving_licence, Distribution_channel, CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Seniority AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Seniority AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN regexp_full_match(trim(CAST(Seniority AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Seniority AS VARCHAR), ' ') AS HUGEINT) END) END AS INTEGER)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Seniority AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Seniority AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN regexp_full_match(trim(CAST(Seniority AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Seniority AS VARCHAR), ' ') AS HUGEINT) END) END AS INTEGER)) END AS Seniority, CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Policies_in_force AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Policies_in_force AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(Policies_in_force AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Policies_in_force AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Policies_in_force AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Policies_in_force AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(Policies_in_force AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Policies_in_force AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) END AS Policies_in_force, CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Max_policies AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_policies AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(Max_policies AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_policies AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Max_policies AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_policies AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(Max_policies AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_policies AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) END AS Max_policies, CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Max_products AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_products AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(Max_products AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_products AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Max_products AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_products AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(Max_products AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Max_products AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) END AS Max_products, Lapse, Date_lapse, Payment, CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Premium AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Premium AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Premium AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS Premium, CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Cost_claims_year AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Cost_claims_year AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Cost_claims_year AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS Cost_claims_year, CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_year AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_year AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) END AS N_claims_year, CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_history AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_history AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_history AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_history AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_history AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_history AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN (CASE WHEN regexp_full_match(trim(CAST(N_claims_history AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(N_claims_history AS VARCHAR), ' ') AS HUGEINT) END) END AS BIGINT)) END AS N_claims_history, R_Claims_history, Type_risk, Area, Second_driver, Year_matriculation, CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Power AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Power AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Power AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Power AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Power AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(Power AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Power AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Power AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Power AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Power AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS Power, CASE WHEN (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Cylinder_capacity AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Cylinder_capacity AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN regexp_full_match(trim(CAST(Cylinder_capacity AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Cylinder_capacity AS VARCHAR), ' ') AS HUGEINT) END) END AS INTEGER)) < 0 THEN NULL ELSE (CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Cylinder_capacity AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Cylinder_capacity AS VARCHAR), ' ') AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN regexp_full_match(trim(CAST(Cylinder_capacity AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(Cylinder_capacity AS VARCHAR), ' ') AS HUGEINT) END) END AS INTEGER)) END AS Cylinder_capacity, CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Value_vehicle AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Value_vehicle AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN abs(CASE WHEN regexp_full_match(trim(CAST(Value_vehicle AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Value_vehicle AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(CAST(Value_vehicle AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Value_vehicle AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Value_vehicle AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS Value_vehicle, N_doors, Type_fuel, CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Length AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Length AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Length AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Length AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Length AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(Length AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Length AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Length AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Length AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Length AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS Length, CASE WHEN (CASE WHEN regexp_full_match(trim(CAST(Weight AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Weight AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Weight AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Weight AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Weight AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) < 0 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(Weight AS VARCHAR), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Weight AS VARCHAR), ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Weight AS VARCHAR), ' ')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Weight AS VARCHAR), ' ')), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(trim(CAST(Weight AS VARCHAR), ' ')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) END AS Weight, Updated_by, Ingest_ts FROM motor_policies
