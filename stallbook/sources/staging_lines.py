"""Recover sales from corrupt staging files, line by line.

Crashes truncate lines and retries duplicate them, so quotes may be unbalanced and a CSV reader
would merge valid lines into a preceding malformed one. Each line is parsed independently instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    nullif,
    rtrim,
    split,
    struct,
    when,
)

from stallbook.functions.clock import TIMESTAMP_PATTERN
from stallbook.operators.ordering import assign_row_numbers
from stallbook.schemas import SALE, STAGING_LINES
from stallbook.sources.staging_csv import HEADER
from stallbook.storage.files import store
from stallbook.storage.scratch import checkpoint

# Six unquoted, unpadded fields: id, timestamp, three optional integers and an optional amount.
_INTEGER = r"(?:-?\d++)"
_AMOUNT = r"(?:-?\d++(?:\.\d\d?)?)"
_RECORD_LAYOUT = (
    rf"\A{_INTEGER},(?!0000){TIMESTAMP_PATTERN}(?:,{_INTEGER}?){{3}},{_AMOUNT}?\r?\z"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under `path`, assigning `line_id` in write order."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.selectExpr(
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS raw_line",
    )
    sort_columns = ["written_at", "file_name", "block", "place"]
    return assign_row_numbers(lines_df, sort_columns, "line_id").rows.select(
        *STAGING_LINES.names
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line` into sale columns and a `kind` ('record', 'blank', 'header' or 'bad').

    One trailing carriage return is ignored. A line is a record if it matches the record layout
    and every non-empty field casts to its type. `raw_line` is retained only for bad lines.
    """
    line, fields = col("raw_line"), col("_fields")
    typed_columns, is_record = [], fields.isNotNull()
    for index, field in enumerate(SALE):
        raw_value = nullif(fields[index], lit(""))
        typed_columns.append(raw_value.try_cast(field.dataType).alias(field.name))
        is_record &= col(field.name).isNotNull() | raw_value.isNull()
    kind = (
        when(is_record, "record")
        .when(line.isin("", "\r"), "blank")
        .when(line.isin(HEADER, f"{HEADER}\r"), "header")
        .otherwise("bad")
    )
    split_fields = when(line.rlike(_RECORD_LAYOUT), split(rtrim(line, lit("\r")), ","))
    # Single-element generators stop downstream filters from re-evaluating the split and casts.
    return (
        lines_df.withColumn("_fields", explode(array(split_fields)))
        .select("*", inline(array(struct(*typed_columns))))
        .withColumn("kind", kind)
        .withColumn("raw_line", when(col("kind") == "bad", line))
        .drop("_fields")
    )


def records(classified_df: DataFrame) -> DataFrame:
    """Return the lines classified as valid sale records."""
    return classified_df.where(col("kind") == "record")


def bad_lines(classified_df: DataFrame) -> DataFrame:
    """Return the malformed lines: those that are not records, blank lines or headers."""
    return classified_df.where(col("kind") == "bad")


def latest_records(classified_df: DataFrame) -> DataFrame:
    """Return the latest record for each transaction, with its record count as `copies`.

    The latest record is kept because a retry rewrites lines truncated by a crash.
    """
    key, *value_columns = SALE.names
    agg_exprs = (
        max_by(name, "line_id").alias(name) for name in (*value_columns, "file_name")
    )
    return (
        records(classified_df).groupBy(key).agg(*agg_exprs, count("*").alias("copies"))
    )


def parse_and_quarantine(lines_df: DataFrame, path: str) -> DataFrame:
    """Quarantine bad lines in the new Parquet folder `path` and return the deduplicated sales."""
    classified_df = checkpoint(classify_lines(lines_df))
    bad_lines(classified_df).select(*STAGING_LINES.names).hint(
        "rebalance"
    ).write.parquet(path)
    return latest_records(classified_df)


def ingest_lines(lines_df: DataFrame, target: str) -> DataFrame:
    """Write `transactions` and `bad_lines` under the new folder `target`; return `transactions`."""
    return store(
        parse_and_quarantine(lines_df, f"{target}/bad_lines"), f"{target}/transactions"
    )
