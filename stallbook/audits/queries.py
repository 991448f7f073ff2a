"""Audit queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.audits import completeness, integrity, quality, staging, tickets
from stallbook.plans.queries import create_loaded_warehouse
from stallbook.sources.catalogs import to_catalog_entries
from stallbook.sources.dataset import Dataset


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales log rows that fail each data quality check before loading."""
    dataset = Dataset(spark, data_dir)
    return quality.profile_data_quality(
        dataset.transactions, dataset.vendors, dataset.products
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids in sales that match no catalog entry, with the revenue omitted from rankings."""
    dataset = Dataset(spark, data_dir)
    return quality.find_orphan_keys(dataset.sales, dataset.vendors, dataset.products)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each primary and foreign key in a freshly loaded star schema."""
    return integrity.count_key_violations(
        create_loaded_warehouse(Dataset(spark, data_dir)).star()
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows that are stale due to renames, price changes or removals."""
    dataset = Dataset(spark, data_dir)
    vendor_drift = quality.drift(to_catalog_entries(dataset.vendor_snapshots, "vendor"))
    return vendor_drift.union(
        quality.drift(to_catalog_entries(dataset.product_snapshots, "product"))
    )


def staging_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staging file for a header and count its valid, duplicate and malformed lines."""
    return staging.audit_staged_files(Dataset(spark, data_dir).staging_lines)


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that are missing, extra, mismatched or duplicated in staging."""
    dataset = Dataset(spark, data_dir)
    return staging.reconcile(dataset.staging_lines, dataset.sales)


def extract_missed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions the extract skips because they arrive at or below its watermark."""
    return completeness.find_skipped_transactions(Dataset(spark, data_dir).feed)


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the log's transaction ids, counting the missing ids found in the feed."""
    dataset = Dataset(spark, data_dir)
    return completeness.find_id_gaps(dataset.transactions, dataset.feed)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily arrival lag and count sales that exceed the one-minute load interval."""
    return completeness.compute_daily_arrival_lag(Dataset(spark, data_dir).feed)


def price_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mismatches between charged amounts and catalog prices by vendor and product."""
    dataset = Dataset(spark, data_dir)
    return tickets.summarize_price_mismatches(dataset.sales, dataset.products)


def double_ring_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate sales: same values, different ids and at most two seconds apart."""
    return tickets.find_duplicate_sales(Dataset(spark, data_dir).sales)


def ticket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose amount is an extreme outlier for their product."""
    return tickets.find_outliers(Dataset(spark, data_dir).sales)
