"""Item co-occurrence counts, computed without exploding baskets into pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, size
from pyspark.sql.types import IntegralType

from stallbook.schemas import DOUBLE, LONG, schema_of

PAIR_COUNT_SCHEMA = schema_of(anchor=LONG, low=LONG, high=LONG, baskets=DOUBLE)
MAX_MATRIX_BASKETS = 10_000
MAX_MATRIX_ITEMS = 1024


def count_item_pairs(baskets: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count the `baskets` that contain each item pair (`low`, `high`).

    `items` must be an array of distinct integers. Each basket contributes `weight`, which must
    be positive and defaults to 1. If there is an integer `anchor` column, pairs are counted
    separately for each anchor.

    Each task multiplies its binary basket-by-item matrix by its transpose and emits each
    non-zero total once. This map-side aggregation yields one row per pair regardless of the
    number of baskets and needs no prior shuffle.
    """
    anchor = col("anchor") if "anchor" in baskets.columns else lit(0)
    weight = lit(1) if weight is None else weight
    is_integral = isinstance(baskets.select(weight).schema[0].dataType, IntegralType)
    total = rint(F.sum("baskets")).cast(LONG) if is_integral else F.sum("baskets")

    # These are closures so that executors can run them without having this package installed.
    def count_chunk(chunk: pa.RecordBatch) -> Iterator[pa.Table]:
        items, col_indices = np.unique(
            chunk["items"].flatten().to_numpy(), return_inverse=True
        )
        if len(chunk) > MAX_MATRIX_BASKETS or (
            len(items) > MAX_MATRIX_ITEMS and len(chunk) > 1
        ):
            yield from count_chunk(chunk[: len(chunk) // 2])
            yield from count_chunk(chunk[len(chunk) // 2 :])
            return
        row_indices = np.repeat(
            np.arange(len(chunk)), chunk["items"].value_lengths().to_numpy()
        )
        matrix = np.zeros((len(chunk), len(items)))
        matrix[row_indices, col_indices] = np.sqrt(chunk["weight"].to_numpy())[
            row_indices
        ]
        cooccurrence = np.triu(matrix.T @ matrix, 1)
        low, high = cooccurrence.nonzero()
        anchors = np.full(len(low), chunk["anchor"][0].as_py())
        yield pa.table(
            [anchors, items[low], items[high], cooccurrence[low, high]],
            PAIR_COUNT_SCHEMA.names,
        )

    def split_by_anchor(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, starts, lengths = np.unique(
            batch["anchor"], return_index=True, return_counts=True
        )
        return map(batch.slice, starts, lengths)

    def merge_counts(left: pa.Table, right: pa.Table) -> pa.Table:
        by_pair = pa.concat_tables([left, right]).group_by(
            PAIR_COUNT_SCHEMA.names[:3], use_threads=False
        )
        return by_pair.aggregate([("baskets", "sum")]).rename_columns(
            PAIR_COUNT_SCHEMA.names
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(split_by_anchor, batches))
        for _, anchor_chunks in groupby(chunks, key=lambda chunk: chunk["anchor"][0]):
            yield from reduce(
                merge_counts, chain.from_iterable(map(count_chunk, anchor_chunks))
            ).to_batches()

    return (
        baskets.where(size("items") > 1)
        .select(
            anchor.cast(LONG).alias("anchor"),
            weight.cast(DOUBLE).alias("weight"),
            "items",
        )
        .sortWithinPartitions("anchor")
        .mapInArrow(count_partition, PAIR_COUNT_SCHEMA)
        .groupBy("anchor", "low", "high")
        .agg(total.alias("baskets"))
    )
