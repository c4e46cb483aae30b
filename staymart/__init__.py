"""A Spark warehouse for short-term rentals, visitor statistics and climate normals."""

__version__ = "0.1.0"
