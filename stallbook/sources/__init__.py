"""Readers for sales in Parquet directories, staging CSV files and relational databases."""
