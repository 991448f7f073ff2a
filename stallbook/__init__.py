"""Stallbook: point-of-sale warehousing and analytics on Spark."""

__version__ = "0.1.0"
