"""Reusable DataFrame transformations that take column names as parameters and are not tied to a specific table."""
