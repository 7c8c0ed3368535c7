"""Structured Streaming jobs over the landed ball and match feeds."""
