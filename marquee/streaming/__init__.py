"""Structured Streaming jobs over the rating event stream and the request log."""
