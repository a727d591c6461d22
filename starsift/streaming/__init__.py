"""Structured Streaming jobs that keep a stored table up to date, with exactly-once results across restarts."""
