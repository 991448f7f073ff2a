"""Schemas for all input and stored tables.

Monetary values are exact decimals in dollars. Timestamps are in the till's local time, without
a time zone.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its schema."""


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by nullable `columns`."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LINE_VALUES = schema_of(vendor_id=LONG, product_id=LONG, quantity=LONG, amount=MONEY)
DELIVERY = schema_of(delivery_id=LONG, batch_no=INT, received_at=TIME)

VENDORS = schema_of(vendor_id=LONG, vendor_name=TEXT)
PRODUCTS = schema_of(product_id=LONG, product_name=TEXT, price=MONEY)
TRANSACTIONS = schema_of(schema_of(transaction_id=LONG, sold_at=TEXT), LINE_VALUES)
FEED = schema_of(DELIVERY, TRANSACTIONS)
VENDOR_SNAPSHOTS = schema_of(VENDORS, batch_no=INT)
PRODUCT_SNAPSHOTS = schema_of(PRODUCTS, batch_no=INT)
STAGING_LINES = schema_of(line_id=LONG, file_name=TEXT, raw_line=TEXT)
TILL_LINES = schema_of(rung_at=TIME, vendor_id=LONG, product_id=LONG, quantity=LONG)
LEGACY_FACTS = schema_of(
    schema_of(sale_id=LONG, transaction_id=LONG, time_id=LONG), LINE_VALUES
)
LEGACY_TIMES = schema_of(time_id=LONG, sold_at=TEXT)
SAVED_FILTERS = schema_of(
    filter_id=LONG,
    date_start=DATE,
    date_end=DATE,
    single_day=DATE,
    vendor_names=ArrayType(TEXT),
    product_names=ArrayType(TEXT),
)

SALE = schema_of(schema_of(transaction_id=LONG, sale_time=TIME), LINE_VALUES)
DATED_SALE = schema_of(SALE, sale_date=DATE)
CLOCK_TIME = schema_of(
    time_id=LONG, sale_time=TIME, hour=INT, day=INT, month=INT, year=INT
)
DIM_TIME = schema_of(CLOCK_TIME, sale_date=DATE, sale_month=DATE)
# dim_time has about one row per sale. Its time and date are denormalized into the fact table so
# that reports avoid joining two tables of that size.
FACT_SALES = schema_of(schema_of(sale_id=LONG, time_id=LONG), DATED_SALE)
LOADED_IDS = schema_of(transaction_id=LONG, sale_date=DATE)
LOADED_RANGES = schema_of(id_range=LONG, digest=LONG, rejected=LONG)
REJECTS = schema_of(TRANSACTIONS, DELIVERY, reason=TEXT)


def require_columns(columns: Collection[str], schema: StructType, source: str) -> None:
    """Raise `MissingColumnsError` unless `columns` includes every column of `schema`."""
    missing = [name for name in schema.names if name not in columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "the input"
) -> DataFrame:
    """Select and cast the columns of `schema`; values that cannot be cast become null."""
    require_columns(df.columns, schema, source)
    return df.select(*(col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it can be pruned."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)
