"""Models trained on the catalog to fill in its missing data."""
