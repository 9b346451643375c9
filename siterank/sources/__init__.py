"""Readers for the raw inputs, declared payload schemas and the table store."""
