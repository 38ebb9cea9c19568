"""Reusable DataFrame operators: deduplication, lookups, change history, quality."""
