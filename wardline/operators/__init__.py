"""Reusable DataFrame operators: deduplication, upsert, percentiles, checks, layout."""
