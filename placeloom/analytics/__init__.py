"""Reports on deliveries, the catalog and the search log."""
