"""Reusable DataFrame operators: ordering, deduplication, joins, profiling, checks."""
