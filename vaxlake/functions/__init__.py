"""Column-level helpers built from Spark's built-in expressions (no Python UDFs)."""
