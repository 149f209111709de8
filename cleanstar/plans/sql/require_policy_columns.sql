SELECT * FROM motor_policies
