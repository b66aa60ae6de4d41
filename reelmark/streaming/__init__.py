"""Structured Streaming jobs over landing folders, each resumable from its checkpoint."""
