"""Structured Streaming jobs over the sighting stream."""
