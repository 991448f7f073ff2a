"""Parquet folders on shared storage: persisted tables, run logs and scratch space."""
