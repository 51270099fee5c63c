"""Structured Streaming jobs over an arriving loan feed."""
