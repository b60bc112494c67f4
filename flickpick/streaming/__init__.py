"""Structured Streaming jobs over the rating stream and the raw feed."""
