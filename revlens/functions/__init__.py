"""Column expressions: all native Spark functions, no Python UDFs."""
