"""Structured Streaming jobs that keep daily tables current as raw rows arrive."""
