"""Structured Streaming forms of the sync and attribution jobs."""
