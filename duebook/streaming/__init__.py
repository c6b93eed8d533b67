"""Structured Streaming jobs that update tables incrementally as transactions arrive."""
