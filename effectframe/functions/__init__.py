"""Column expressions and aggregates, all composed of Spark's built-in functions."""
