"""Reusable DataFrame transformations that are independent of the archive's table schemas."""
