"""Readers for landing tables, uploaded bodies and exported CSV text."""
