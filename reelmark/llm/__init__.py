"""Text corpus preprocessing for language model training: deduplication, scoring, mixing and tokenization.

Nothing else in the library depends on this package.
"""
