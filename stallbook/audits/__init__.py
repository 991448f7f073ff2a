"""Audits that detect invalid, missing or incorrectly loaded data."""
