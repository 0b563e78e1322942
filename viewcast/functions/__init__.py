"""Column expressions for dates, arithmetic, CSV and JSON."""
