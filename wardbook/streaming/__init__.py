"""Structured Streaming jobs that incrementally update stored tables between the daily refreshes."""
