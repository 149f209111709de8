WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ID, Date_start_contract, Date_last_renewal, Date_next_renewal, Date_birth, Date_driving_licence,
            Distribution_channel, Seniority, Policies_in_force, Max_policies, Max_products, Lapse, Date_lapse, Payment,
            Cost_claims_year, N_claims_year, N_claims_history, R_Claims_history, Type_risk, Area, Second_driver,
            Year_matriculation, Power, Cylinder_capacity, Value_vehicle, N_doors, Type_fuel, Length, Weight, Updated_by
        ORDER BY Ingest_ts DESC NULLS LAST, Premium DESC NULLS LAST
    ) AS version_rank
    FROM motor_policies
)
SELECT ID, Date_start_contract, Date_last_renewal, Date_next_renewal, Date_birth, Date_driving_licence,
    Distribution_channel, Seniority, Policies_in_force, Max_policies, Max_products, Lapse, Date_lapse, Payment,
    Premium, Cost_claims_year, N_claims_year, N_claims_history, R_Claims_history, Type_risk, Area, Second_driver,
    Year_matriculation, Power, Cylinder_capacity, Value_vehicle, N_doors, Type_fuel, Length, Weight, Updated_by, Ingest_ts
FROM ranked
WHERE version_rank = 1
