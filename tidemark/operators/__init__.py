"""Reusable DataFrame operators: latest record per key, surrogate keys,
type-2 history, as-of lookups and keyed upserts."""
