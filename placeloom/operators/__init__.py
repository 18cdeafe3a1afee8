"""Reusable DataFrame transformations composed by the plans and analytics."""
