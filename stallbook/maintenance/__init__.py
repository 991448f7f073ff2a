"""Maintenance jobs that correct, summarize and compact stored tables between loads."""
