"""Structured Streaming jobs: landed files merged as they arrive."""
