SELECT CAST(count(*) AS BIGINT) AS distinct_ids FROM (SELECT DISTINCT ID FROM motor_policies)
