"""Validation and source reconciliation for staging files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct, when

from stallbook.functions.measures import coalesce_zero
from stallbook.schemas import SALE
from stallbook.sources.staging_lines import classify_lines, latest_records, records
from stallbook.storage.scratch import checkpoint, checkpoint_with_stats

LINE_KINDS = ("record", "blank", "header", "bad")


def audit_staged_files(lines: DataFrame) -> DataFrame:
    """Check whether each file starts with a header and count its lines by kind.

    `repeated_lines` counts records whose transaction id appears on an earlier line of any file.
    """
    classified_lines = checkpoint(
        classify_lines(lines).select("file_name", "line_id", "kind", "transaction_id")
    )
    first_header_id = F.min(when(col("kind") == "header", col("line_id")))
    file_stats = classified_lines.groupBy("file_name").agg(
        first_header_id.eqNullSafe(F.min("line_id")).alias("has_header"),
        count("*").alias("line_count"),
        *(count_if(col("kind") == kind).alias(f"{kind}_lines") for kind in LINE_KINDS),
    )
    first_seen_counts = (
        records(classified_lines)
        .groupBy("transaction_id")
        .agg(min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("originals"))
    )
    duplicate_count = (col("record_lines") - coalesce_zero("originals")).alias(
        "repeated_lines"
    )
    return file_stats.join(first_seen_counts, "file_name", "left").select(
        *file_stats.columns, duplicate_count
    )


def reconcile(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Return discrepancies between staging and the sales log, with one `finding` per transaction.

    In order of precedence: 'not_staged', 'not_in_source', 'differs' and 'repeated'. A sale is
    only expected in staging if its id is positive and does not exceed the maximum staged id.
    """
    staged_sales, stats = checkpoint_with_stats(
        latest_records(classify_lines(lines)).select(*SALE.names, "copies"),
        highest_id=F.max("transaction_id"),
    )
    source_sales = sales.where(col("transaction_id") <= lit(stats.highest_id))

    values = struct(*SALE.names[1:])
    finding = (
        when(col("staged").isNull(), when(col("transaction_id") > 0, "not_staged"))
        .when(col("source").isNull(), "not_in_source")
        .when(col("staged") != col("source"), "differs")
        .when(col("copies") > 1, "repeated")
    )
    return (
        staged_sales.select("transaction_id", "copies", values.alias("staged"))
        .join(
            source_sales.select("transaction_id", values.alias("source")),
            "transaction_id",
            "full",
        )
        .select(
            "transaction_id",
            finding.alias("finding"),
            coalesce_zero("copies").alias("copies"),
            col("staged.amount").alias("staged_amount"),
            col("source.amount").alias("source_amount"),
        )
        .where(col("finding").isNotNull())
    )
