"""Readers for raw tables and landed payloads, and the versioned table store."""
