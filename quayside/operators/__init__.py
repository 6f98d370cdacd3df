"""Reusable DataFrame operators: batch selection, quality checks, dense keys, sketches, joins."""
