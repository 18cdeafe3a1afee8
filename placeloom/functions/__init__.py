"""Column expressions built from native Spark functions; none requires a Python worker."""
