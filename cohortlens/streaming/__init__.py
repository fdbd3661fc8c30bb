"""Incremental versions of the panel analyses on Structured Streaming."""
