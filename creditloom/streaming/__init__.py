"""Structured Streaming jobs that incrementally update features, applications and decisions."""
