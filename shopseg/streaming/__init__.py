"""Structured Streaming jobs over the listing topic."""
