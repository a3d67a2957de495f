"""Structured Streaming jobs: record delivery, hourly counts and streaming merge."""
