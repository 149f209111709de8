SELECT DISTINCT ID FROM motor_policies ORDER BY ID NULLS FIRST
