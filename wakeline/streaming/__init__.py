"""Structured Streaming jobs over the position feed."""
