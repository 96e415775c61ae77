"""Column expressions. All are native Spark SQL and independent of the session time zone."""
