"""Column expressions for timestamps, monetary amounts and volume bands."""
