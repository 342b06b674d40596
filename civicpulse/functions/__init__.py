"""Column expressions shared by the plans (dates, text rules, statistics)."""
