"""Structured Streaming versions of the incremental reports."""
