"""Rollups by calendar period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    format_string,
    grouping,
    inline,
    lit,
    month,
    struct,
    when,
    year,
)

from stallbook.functions.literals import create_single_row_df
from stallbook.schemas import DATE

# Period label format for each grain, ordered from coarsest to finest.
PERIOD_FORMATS = {
    "year": "%04d",
    "month": "%04d-%02d",
    "day": "%04d-%02d-%02d",
    "hour": "%04d-%02d-%02dT%02d",
}


def aggregate_by_hour(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` per non-empty `sale_date` and `hour`, labeled by `grain` and `period`."""
    sale_date = col("sale_date")
    date_parts = (year(sale_date), month(sale_date), dayofmonth(sale_date), "hour")
    period = format_string(PERIOD_FORMATS["hour"], *date_parts)
    return (
        df.groupBy("sale_date", "hour")
        .agg(*aggregates)
        .select(lit("hour").alias("grain"), period.alias("period"), "*")
        .drop("sale_date", "hour")
    )


def aggregate_by_period(
    df: DataFrame, grains: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per `grain` and non-empty `period`, plus an 'all' grand total.

    `df` needs a `sale_date` column, and `hour` for the hourly grain. An all-null placeholder row
    ensures that 'all' exists even for empty input; the aggregates must ignore that row.
    """
    all_grains = list(PERIOD_FORMATS)
    cols_by_grain = {
        grain: all_grains[: all_grains.index(grain) + 1] for grain in grains
    }
    group_cols = max(cols_by_grain.values(), key=len)
    label = struct(lit("all").alias("grain"), lit("all").alias("period"))
    for grain in sorted(grains, key=all_grains.index):
        period = format_string(PERIOD_FORMATS[grain], *cols_by_grain[grain]).alias(
            "period"
        )
        grain_label = struct(lit(grain).alias("grain"), period)
        label = when(col(grain).isNotNull(), grain_label).otherwise(label)

    sale_date = col("sale_date")
    placeholder_df = create_single_row_df(
        df.sparkSession, lit(None).cast(DATE).alias("sale_date")
    )
    return (
        df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumns(
            {
                "year": year(sale_date),
                "month": month(sale_date),
                "day": dayofmonth(sale_date),
            }
        )
        .groupingSets([*cols_by_grain.values(), []], *group_cols)
        .agg(grouping("year").alias("_overall"), *aggregates)
        .where("_overall = 1 OR year IS NOT NULL")
        .select(inline(array(label)), "*")
        .drop("_overall", *group_cols)
    )
