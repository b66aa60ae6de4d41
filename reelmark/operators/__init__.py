"""DataFrame operators that handle data skew on user and movie keys."""
