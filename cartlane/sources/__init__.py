"""Readers for the raw order files, the declared schemas and the table store."""
