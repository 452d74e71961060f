"""Readers for delivered files and stored tables, and table writers."""
