"""Structured Streaming jobs that incrementally update tables from streams of edge-list lines and edge changes."""
