"""Structured Streaming jobs that keep stores of the newest record versions up to date."""
