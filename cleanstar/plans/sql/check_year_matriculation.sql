SELECT ID, Date_start_contract, Date_last_renewal, Date_next_renewal, Date_birth, Date_driving_licence, Distribution_channel, Seniority, Policies_in_force, Max_policies, Max_products, Lapse, Date_lapse, Payment, Premium, Cost_claims_year, N_claims_year, N_claims_history, R_Claims_history, Type_risk, Area, Second_driver, CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(Year_matriculation, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year_matriculation, ' ') AS HUGEINT) END) BETWEEN 1900 AND 2025 THEN TRY_CAST(trim(Year_matriculation, ' ') AS INTEGER) END AS INTEGER) AS Year_matriculation, Power, Cylinder_capacity, Value_vehicle, N_doors, Type_fuel, Length, Weight, Updated_by, Ingest_ts FROM motor_policies
