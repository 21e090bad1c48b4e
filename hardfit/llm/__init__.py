"""Operators for preparing training text: search, deduplication, scoring, sharding and packing."""
