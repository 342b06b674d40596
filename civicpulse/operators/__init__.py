"""Reusable DataFrame operators: dedup, spines, period windows, shares, correlation."""
