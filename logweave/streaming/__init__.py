"""Structured Streaming versions of the aggregations and the typed table."""
