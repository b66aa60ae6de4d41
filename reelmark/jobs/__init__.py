"""Batch jobs that each write one output directory, published atomically on completion."""
