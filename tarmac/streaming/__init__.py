"""Structured Streaming jobs over landed flight files."""
