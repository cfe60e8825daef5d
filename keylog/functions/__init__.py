"""Column-level functions (all native Spark expressions, no Python UDFs)."""
