"""Structured Streaming jobs that keep job state and dashboard counts current."""
