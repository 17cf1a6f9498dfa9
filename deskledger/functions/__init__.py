"""Column expressions for timestamps, numbers, delta actions and CSV text, using only Spark built-ins."""
