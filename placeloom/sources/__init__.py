"""I/O for input tables, CSV deliveries, the catalog store and the shared workspace."""
