"""Reports on movies, genres, users and data quality, implemented as DataFrame transformations."""
