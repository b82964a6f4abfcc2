"""Incremental jobs over arriving data."""
