"""Structured Streaming versions of the maintenance jobs."""
