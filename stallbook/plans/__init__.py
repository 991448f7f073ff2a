"""Batch jobs that record sales, extract them to staging and load the star schema."""
