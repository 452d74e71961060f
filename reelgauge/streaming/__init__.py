"""Structured Streaming versions of the batch loads, for continuously arriving data."""
