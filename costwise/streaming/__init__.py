"""Structured Streaming jobs over the usage feed."""
