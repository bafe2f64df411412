"""Structured Streaming versions of the scoring jobs."""
