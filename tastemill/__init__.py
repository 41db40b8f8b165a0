"""Recommendation and market-basket analytics on PySpark."""

__version__ = "0.1.0"
