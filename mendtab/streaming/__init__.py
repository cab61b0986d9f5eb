"""Structured Streaming jobs that check rows as they arrive."""
