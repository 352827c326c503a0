"""Structured Streaming jobs over the raw return feed."""
