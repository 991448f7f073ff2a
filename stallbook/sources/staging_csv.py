"""Read and write the staging CSV format, which round-trips any transaction unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import DataType, StructField

from stallbook.schemas import (
    LINE_VALUES,
    LONG,
    TEXT,
    TRANSACTIONS,
    empty_dataframe,
    schema_of,
)
from stallbook.storage.files import Location

FILE_SCHEMA = schema_of(schema_of(transaction_id=LONG, timestamp=TEXT), LINE_VALUES)
HEADER = ",".join(FILE_SCHEMA.names)

# RFC 4180 quoting. Spark's defaults would trim spaces and treat backslashes as escapes.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable. Files of about 14 MB stay well below Spark's maximum input
# partition size, so that limit still bounds how much one task reads.
WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "maxRecordsPerFile": 250_000}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def to_staging_rows(transactions: DataFrame) -> DataFrame:
    """Select the six staging columns and rename them to match the CSV header."""
    return transactions.select(*TRANSACTIONS.names).toDF(*FILE_SCHEMA.names)


def write_staged(transactions: DataFrame, folder: str) -> DataFrame:
    """Write a new folder of CSV files, each with a header and sorted by id, and read it back."""
    staging_df = to_staging_rows(transactions).sortWithinPartitions("transaction_id")
    staging_df.write.options(**WRITE_OPTIONS).csv(folder)
    return read_staged(staging_df.sparkSession, folder)


def read_staged(
    spark: SparkSession,
    folder: str,
    *,
    header: bool = True,
    **partition_columns: DataType,
) -> DataFrame:
    """Read staged transactions; an empty `sold_at` is read as null.

    By default, a file that does not start with the header is an error. With `header=False`,
    headers are optional, CRLF line endings are accepted and header lines are skipped anywhere.

    `partition_columns` declares columns to read from `name=value` partition folders. For files
    that may be corrupt, use `staging_lines` instead.
    """
    output_schema = schema_of(TRANSACTIONS, **partition_columns)
    if not Location(spark, folder).exists():
        return empty_dataframe(spark, output_schema)
    csv_schema = (
        FILE_SCHEMA if header else schema_of(**dict.fromkeys(FILE_SCHEMA.names, TEXT))
    )
    read_schema = schema_of(csv_schema, **partition_columns)
    df = (
        spark.read.schema(read_schema)
        .options(**READ_OPTIONS)
        .csv(folder, header=header)
    )
    if not header:
        df = (
            df.withColumn("amount", nullif(rtrim("amount", lit("\r")), lit("")))
            .where(concat_ws(",", *FILE_SCHEMA.names) != HEADER)
            .withColumns({field.name: _strict_cast(field) for field in FILE_SCHEMA})
        )
    return df.select(*read_schema.names).toDF(*output_schema.names)


def _strict_cast(field: StructField) -> Column:
    raw_value = col(field.name)
    error_message = concat(
        lit(f"a staging file has an unreadable {field.name}: "), raw_value
    )
    cast_error = when(raw_value.isNotNull(), raise_error(error_message))
    return coalesce(raw_value.try_cast(field.dataType), cast_error)
