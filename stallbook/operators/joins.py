"""Join helpers for a small side and a side that may be millions of times larger.

Rows are broadcast only after their size is checked against `spark.sql.autoBroadcastJoinThreshold`.
A side above the threshold is shuffled instead, and adaptive query execution handles skewed keys.
Unless broadcasts are disabled, a size-bounded Bloom filter may be applied first to keep unmatched
rows out of the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    shiftright,
    shiftrightunsigned,
    signum,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType

from stallbook.storage.scratch import checkpoint_with_stats

BYTES_PER_VALUE = 8
MAX_PUSHED_RANGES = 32
BANDS_PER_DOUBLING = 256

# The Bloom filter is a table of 64-bit words. Its size is capped, and it is skipped when the key
# count would push the false positive rate to about one third.
MAX_FILTER_WORDS = 2**20
KEYS_PER_WORD = 8
MAX_FILTER_KEYS = 24 * MAX_FILTER_WORDS


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether `size_in_bytes` is within the session's broadcast threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size_in_bytes <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(BYTES_PER_VALUE * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += zeroifnull(array_size(field.name)) * BYTES_PER_VALUE
    return row_bytes


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the small side of a join and hint a broadcast if its measured size allows it.

    Spark estimates an aggregate of the sales to be as large as the sales themselves, so it would
    shuffle them before learning the actual size. Columns may be scalars or numeric arrays.
    """
    df, stats = checkpoint_with_stats(df, bytes=F.sum(_estimate_row_bytes(df)))
    can_broadcast = fits_broadcast(df.sparkSession, stats.bytes or 0)
    return df.hint("broadcast" if can_broadcast else "merge")


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Mark `df` for broadcast if `num_rows` rows fit the threshold. Assumes numeric columns."""
    can_broadcast = fits_broadcast(
        df.sparkSession, num_rows * len(df.columns) * BYTES_PER_VALUE
    )
    return broadcast(df) if can_broadcast else df


def _fits_filter(spark: SparkSession, num_keys: int) -> bool:
    return num_keys <= MAX_FILTER_KEYS and fits_broadcast(spark, 0)


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` and rows that definitely do not."""
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    word_index = shiftrightunsigned(key_hash, 18) % min(
        num_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined_df.where(may_match).drop(*bloom_df.columns), joined_df.where(
        ~may_match
    ).drop(*bloom_df.columns)


def prefilter_by_keys(
    target_df: DataFrame,
    keys_df: DataFrame,
    num_keys: int,
    num_target_rows: int | None = None,
) -> DataFrame:
    """Return a superset of the rows in `target_df` that match `keys_df`.

    A small key set is applied as a broadcast semi join, so unmatched rows are never shuffled. A
    larger one uses a Bloom filter if `num_target_rows` implies enough unmatched rows to justify it.
    """
    spark = keys_df.sparkSession
    if fits_broadcast(spark, num_keys * len(keys_df.columns) * BYTES_PER_VALUE):
        return target_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    if num_target_rows is None:
        return target_df
    if fits_broadcast(
        spark, num_target_rows * len(target_df.columns) * BYTES_PER_VALUE
    ):
        return target_df
    if num_target_rows > 2 * num_keys and _fits_filter(spark, num_keys):
        return _split_by_bloom_filter(target_df, keys_df, num_keys)[0]
    # Force a sort-merge join: Spark estimates from file sizes, which understate well-compressed data.
    return target_df.hint("merge")


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    post_shuffle: Callable[[DataFrame], DataFrame] = lambda shuffled_df: shuffled_df,
) -> DataFrame:
    """Run a 'left' or 'left_anti' join with few matches, avoiding a shuffle of unmatched rows.

    `post_shuffle` is applied to any rows that do have to be shuffled.
    """
    lookup_df, stats = checkpoint_with_stats(
        lookup_df, bytes=F.sum(_estimate_row_bytes(lookup_df))
    )
    if fits_broadcast(lookup_df.sparkSession, stats.bytes or 0):
        return df.join(broadcast(lookup_df), join_key, how)
    if not _fits_filter(lookup_df.sparkSession, stats.size):
        return post_shuffle(df.join(lookup_df.hint("merge"), join_key, how))
    candidates_df, unmatched_df = _split_by_bloom_filter(
        df, lookup_df.select(join_key), stats.size
    )
    joined_df = post_shuffle(candidates_df.join(lookup_df.hint("merge"), join_key, how))
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


class IdRangeFilter(NamedTuple):
    """A range predicate (`condition`) and the number of ids it was built from (`size`)."""

    condition: Column
    size: int


def build_id_range_filter(df: DataFrame, key: str) -> IdRangeFilter:
    """Build a predicate of a few ranges on the integer `key` that cover every id in `df`.

    When pushed down to a stored table, it lets Parquet skip row groups far from the batch,
    even if an old outlier id would make a single range span all history. Ids are grouped into
    logarithmic bands; 64-bit integers produce fewer than 33,000 of them.
    """
    value = col(key).cast("double")
    band_index = floor(signum(value) * log2(F.abs(value) + 1) * BANDS_PER_DOUBLING)
    band_stats_df = df.groupBy(band_index).agg(
        F.min(key).alias("low"), F.max(key).alias("high"), count("*").alias("ids")
    )
    bands = sorted(band_stats_df.dropna().collect(), key=lambda band: band.low)
    if not bands:
        return IdRangeFilter(lit(False), 0)

    indices_by_gap_desc = sorted(
        range(1, len(bands)), key=lambda i: bands[i - 1].high - bands[i].low
    )
    boundaries = [0, *sorted(indices_by_gap_desc[: MAX_PUSHED_RANGES - 1]), len(bands)]
    predicates = (
        f"({key} >= {bands[start].low} AND {key} <= {bands[end - 1].high})"
        for start, end in zip(boundaries, boundaries[1:])
    )
    return IdRangeFilter(expr(" OR ".join(predicates)), sum(band.ids for band in bands))
