"""Top-N and first-per-key selection, with map-side filtering before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from stallbook.operators.joins import materialize_lookup

BUCKET_BITS = 10


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based rank in `rank_col`.

    Spark also applies the limit on the map side, so a skewed group shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def prefilter_top_candidates(
    df: DataFrame, by: Sequence[str], sort_key: str, n: int
) -> DataFrame:
    """Return a small superset of the `n` rows with the highest integer `sort_key` in each group.

    Row counts per key bucket give each group an exact lower bound without sorting the input rows.
    """
    bucket = col("_bucket")
    bucketed_df = df.withColumns(
        {"_group": struct(*by), "_bucket": shiftright(sort_key, BUCKET_BITS)}
    )
    counts_df = bucketed_df.groupBy("_group", bucket).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy(bucket.desc())
    )
    lower_bounds_df = (
        top_per_group(counts_df, ["_group"], [bucket.desc()], n, "_place")
        .withColumn("_higher", cumulative_count - col("count"))
        .where(col("_higher") < n)
        .groupBy("_group")
        .agg(F.min(bucket).alias("_floor"))
    )
    candidates_df = bucketed_df.join(
        materialize_lookup(lower_bounds_df), "_group"
    ).where(bucket >= col("_floor"))
    return candidates_df.select(*df.columns)


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order`."""
    return top_per_group(df, [key], order, 1, "_place").drop("_place")


def top_n_rows(
    df: DataFrame, sort_keys: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows by `sort_keys` descending, with a 1-based rank in `rank_col`."""
    row_struct = struct(
        *sort_keys, *(column for column in df.columns if column not in sort_keys)
    )
    return (
        df.orderBy(*map(desc, sort_keys))
        .limit(n)
        .agg(sort_array(collect_list(row_struct), asc=False).alias("rows"))
        .select(posexplode("rows"))
        .select((col("pos") + 1).alias(rank_col), "col.*")
    )
