"""Joins, ranks and running totals that scale on heavily skewed data."""
