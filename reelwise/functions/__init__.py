"""Column expressions and small array helpers used inside tasks."""
