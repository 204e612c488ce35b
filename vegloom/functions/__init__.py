"""Column expressions shared across jobs, implemented with Spark built-in functions only."""
