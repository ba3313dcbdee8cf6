"""Readers of stored tables and landed files, with declared schemas."""
