"""Vendor and product sales analytics."""
