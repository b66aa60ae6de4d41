"""Readers and parsers for a dataset's typed tables and raw input text files."""
