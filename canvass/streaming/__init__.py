"""Structured Streaming jobs that score incoming records and monitor active campaigns."""
