"""Structured Streaming jobs over drop files."""
