"""Column expressions for prices, numeric checks and error metrics."""
