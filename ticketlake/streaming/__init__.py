"""Structured Streaming jobs that incrementally update tables as API pages and ticket versions arrive."""
