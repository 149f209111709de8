SELECT DISTINCT * FROM motor_policies
