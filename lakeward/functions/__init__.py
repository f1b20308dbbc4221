"""Column expressions implemented with built-in Spark functions."""
