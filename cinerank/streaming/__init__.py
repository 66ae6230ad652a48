"""Structured Streaming jobs over list changes and search requests."""
