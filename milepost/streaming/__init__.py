"""Structured Streaming versions of the history, roster and sync jobs."""
