"""Structured Streaming jobs over the staging listing and document feeds."""
