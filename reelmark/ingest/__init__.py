"""Idempotent loads and merges that keep stored tables up to date and are safe to rerun after a failure."""
