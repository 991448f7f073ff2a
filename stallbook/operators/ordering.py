"""Row numbers and running aggregates over data too large to sort in a single task.

A plain window sends a whole group to one task. These operators range-partition and sort the rows
instead, which splits even a skewed group evenly, and checkpoint the result so that partition
boundaries stay stable across task retries. Only one summary row per partition is exchanged.

`order` must be unique within each group; rows with equal keys would land in the same partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    histogram_numeric,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stallbook.functions.literals import array_literal
from stallbook.storage.measuring import Stats
from stallbook.storage.scratch import checkpoint, checkpoint_with_stats

SortOrder = Sequence[Column | str]

# The low 33 bits of `monotonically_increasing_id` are the 0-based row offset within a partition.
ROW_OFFSET_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """Numbered rows with their row count and the requested aggregates."""

    rows: DataFrame
    size: int
    stats: Stats


def _sort_into_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    row_offset = monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK)
    return df.orderBy(*order).withColumns(
        {"_slice": spark_partition_id(), "_place": row_offset}
    )


def assign_row_numbers(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    after: int = 0,
    **aggregates: Column,
) -> NumberedRows:
    """Assign consecutive row numbers by `order`, starting at `after + 1`.

    Any `aggregates` are computed over all rows in the same pass.
    """
    # With more bins than possible partitions, the histogram never merges bins, so counts are exact.
    histogram = histogram_numeric("_slice", lit(2**31 - 1))
    sorted_df, stats = checkpoint_with_stats(
        _sort_into_partitions(df, order), slices=histogram, **aggregates
    )
    partition_sizes = {
        partition_id: int(count) for partition_id, count in stats.slices or ()
    }
    preceding_partitions = range(max(partition_sizes, default=0))
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in preceding_partitions), initial=after + 1
        )
    )
    row_number = array_literal(offsets, "bigint")[col("_slice")] + col("_place")
    numbered_df = sorted_df.withColumn(output_col, row_number).drop("_slice", "_place")
    return NumberedRows(numbered_df, stats.size, stats)


def with_running_aggregates(
    df: DataFrame,
    order: SortOrder,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add `<column>_before` and `<column>_total` for each of `value_cols`, per `by` group.

    `<column>_before` aggregates the strictly preceding rows and is null for the first row.
    `<column>_total` aggregates the whole group. `aggregate` must be `F.sum`, `F.min` or `F.max`.
    """
    group_key = struct(*by) if by else lit(0)
    sorted_df = checkpoint(
        _sort_into_partitions(df, [*by, *order]).withColumn("_group", group_key)
    )
    preceding_frame = (Window.unboundedPreceding, -1)

    # These windows process only one row per group and partition.
    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(*preceding_frame)
    seed_rows_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(*(aggregate(column).alias(column) for column in value_cols))
        .select(
            "_group",
            "_slice",
            *(
                aggregate(column).over(preceding_partitions).alias(column)
                for column in value_cols
            ),
            *(
                aggregate(column).over(group_window).alias(f"{column}_total")
                for column in value_cols
            ),
        )
    )

    # A seed row has a null `_place`, so it sorts before the data rows of its partition.
    preceding_rows = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_place")
        .rowsBetween(*preceding_frame)
    )
    new_columns = {}
    for column in value_cols:
        new_columns[f"{column}_before"] = aggregate(column).over(preceding_rows)
        new_columns[f"{column}_total"] = first(f"{column}_total").over(preceding_rows)
    return (
        sorted_df.unionByName(seed_rows_df, allowMissingColumns=True)
        .withColumns(new_columns)
        .where(col("_place").isNotNull())
        .select(*df.columns, *new_columns)
    )
