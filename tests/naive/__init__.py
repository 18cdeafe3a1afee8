"""Plain Python reference implementations for testing the Spark jobs, favouring clarity."""
