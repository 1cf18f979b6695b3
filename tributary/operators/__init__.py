"""Reusable DataFrame operators: duplicate counts, global positions, row-change capture,
change feeds, merge and keyed upsert."""
