"""Structured Streaming jobs that keep stored tables in sync with a message log."""
