"""Readers of the raw feeds, typed staging of them, and table writers."""
