"""Structured Streaming jobs: load and enrich files as they land."""
