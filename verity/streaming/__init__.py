"""Structured Streaming jobs over the status feed and the request log."""
