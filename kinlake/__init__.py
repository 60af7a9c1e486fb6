"""Lakehouse jobs and engagement analytics for a social app, built on PySpark."""

__version__ = "0.1.0"
