"""Structured Streaming jobs that keep the published tables up to date."""
