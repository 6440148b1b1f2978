"""Column expressions and shared filters."""
