"""Structured Streaming jobs over feed files arriving in a folder."""
