"""Structured Streaming jobs for incoming deliveries and search requests."""
