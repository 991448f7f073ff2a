"""Shared column expressions for timestamps, monetary amounts and sales measures."""
