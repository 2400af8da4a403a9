"""Column expressions shared across layers, using only built-in Spark functions."""
