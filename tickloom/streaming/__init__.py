"""Structured Streaming jobs over arriving bar records."""
