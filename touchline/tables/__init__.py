"""Layouts of the fifteen published tables and the transformations that build them from source documents."""
