"""Structured Streaming jobs: running per-user totals of the click log and
continuous scoring of online requests."""
