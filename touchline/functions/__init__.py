"""Column expressions for markup, JSON, cell values, names and arrays."""
