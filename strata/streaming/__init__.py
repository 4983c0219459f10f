"""Structured Streaming jobs over the sales delivery feed."""
