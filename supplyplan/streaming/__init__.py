"""Structured Streaming jobs that incrementally update the planning tables."""
