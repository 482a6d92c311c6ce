"""Structured Streaming forms of the load, clean and report steps."""
