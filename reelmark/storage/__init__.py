"""Storage utilities: atomic output folders, batch-committed tables and scratch space."""
