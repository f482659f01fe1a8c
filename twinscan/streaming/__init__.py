"""Structured Streaming jobs over the upload feed."""
