"""Reusable DataFrame operators: validation, cleaning, profiling, joins, quantiles."""
