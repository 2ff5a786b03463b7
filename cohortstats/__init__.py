"""Descriptive analytics for large-scale student record datasets, built on PySpark."""

__version__ = "0.1.0"
