"""Structured Streaming versions of change-feed jobs."""
