"""Column expressions for text, dates and vectors, and the NumPy helpers that run inside tasks."""
