"""End-to-end pipelines: importing deliveries and refreshing, searching and exporting the catalog."""
