"""Structured Streaming jobs over the trial log."""
