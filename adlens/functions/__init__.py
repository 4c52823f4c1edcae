"""Column expressions and helpers applied to aggregated rows."""
