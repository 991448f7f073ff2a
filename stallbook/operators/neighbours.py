"""Skew-tolerant lag: look up the previous row within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stallbook.functions.draws import one_in
from stallbook.operators.joins import materialize_lookup
from stallbook.operators.ordering import assign_row_numbers

HOT_GROUP_ROWS = 100_000
ROWS_PER_PROBE = 1000
BLOCK_BITS = 14


def with_previous(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the `order` columns of the preceding row in each `by` group.

    The last `order` column must be a unique id. Most groups use a plain window. Groups that
    sampling identifies as skewed are split into blocks, which needs a second shuffle. Each row
    takes one path and both are exact, so a wrong size estimate only affects performance.
    """
    hashed_df = rows.withColumn("_group", xxhash64(*by))
    sample_counts_df = (
        hashed_df.where(one_in(ROWS_PER_PROBE, order[-1])).groupBy("_group").count()
    )
    hot_keys_df = materialize_lookup(
        sample_counts_df.where(col("count") * ROWS_PER_PROBE >= HOT_GROUP_ROWS)
    )

    previous = lag(struct(*order)).over(Window.partitionBy(*by).orderBy(*order))
    if hot_keys_df.isEmpty():
        return rows.withColumn("previous", previous)
    regular_df = hashed_df.join(hot_keys_df, "_group", "left_anti").drop("_group")
    skewed_df = hashed_df.join(hot_keys_df, "_group", "left_semi").drop("_group")
    return regular_df.withColumn("previous", previous).unionByName(
        _with_previous_by_block(skewed_df, by, order)
    )


def _with_previous_by_block(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute the lag over fixed-size blocks, copying each block's last row into the next block."""
    row_number = col("_number")
    group_key = struct(*by)
    block_id, next_row_block_id = (
        shiftright(n, BLOCK_BITS) for n in (row_number, row_number + 1)
    )
    window = Window.partitionBy("_block").orderBy(row_number)
    previous = when(
        lag(group_key).over(window) == group_key, lag(struct(*order)).over(window)
    )
    return (
        assign_row_numbers(rows, [*by, *order], "_number")
        .rows.withColumn("_block", explode(sequence(block_id, next_row_block_id)))
        .withColumn("previous", previous)
        .where(col("_block") == block_id)
        .drop("_number", "_block")
    )
