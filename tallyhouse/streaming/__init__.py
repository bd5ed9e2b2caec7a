"""Structured Streaming jobs that update tables incrementally and can be stopped and restarted at any point."""
