"""General-purpose DataFrame operators that handle skewed keys and deep graphs.

This package is independent of the archive's table schemas.
"""
