"""Structured Streaming versions of the marketplace jobs."""
