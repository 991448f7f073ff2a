"""Find signatures, or other 64-bit hashes, that are shared by more than one record.

A corpus has about as many signatures as words, and nearly all are unique. They are therefore packed
into one binary value per batch and shard for the shuffle, and only shared ones are expanded into
rows. Each signature is reduced to a bucket id made of its shard and 32 more bits; a hash collision
only adds an extra candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, collect_set

from stallbook.llm.flat import RaggedArray, mark_run_starts

SHARD_SIGNATURES = 2_000_000

SignatureFn = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, RaggedArray]]]


def _pack_by_shard(
    buckets: np.ndarray, tags: np.ndarray, route: int | None = None
) -> pa.RecordBatch:
    """Pack `buckets` into one row per shard, with `route` as shuffle key (default: the shard)."""
    shards = buckets >> 32
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(shards[order]))
    distinct_shards = shards[order[starts]]
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "route": (
                distinct_shards
                if route is None
                else np.full(len(distinct_shards), route)
            ),
            "shard": distinct_shards,
            "keys": RaggedArray(buckets.astype(np.uint32)[order], offsets).to_binary(),
            "tags": RaggedArray(tags[order], offsets).to_binary(),
        }
    )


def _route_to_shards(
    tags: np.ndarray, hashes: RaggedArray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Route each distinct bucket in a batch to its shard once, to avoid skew from hot buckets.

    Buckets duplicated within the batch are already known to be shared. All their tags are sent
    together under a batch-specific shuffle key.
    """
    shards = (hashes.values >> np.uint64(32)).view(np.int64) * n_shards >> 32
    buckets = shards << 32 | hashes.values.astype(np.uint32)
    bucket_tags = np.repeat(tags, hashes.sizes)

    sorted_buckets = np.sort(buckets)
    duplicate_buckets = np.append(
        np.unique(sorted_buckets[~mark_run_starts(sorted_buckets)]),
        np.iinfo(np.int64).max,
    )
    send_to_shard = (
        duplicate_buckets[np.searchsorted(duplicate_buckets, buckets)] != buckets
    )
    duplicate_indices = np.flatnonzero(~send_to_shard)
    yield _pack_by_shard(
        buckets[duplicate_indices],
        bucket_tags[duplicate_indices],
        route=-1 - abs(int(tags.sum()) // 2),
    )
    send_to_shard[
        duplicate_indices[np.unique(buckets[duplicate_indices], return_index=True)[1]]
    ] = True
    yield _pack_by_shard(buckets[send_to_shard], bucket_tags[send_to_shard])


def _find_shared_buckets(rows: pa.Table) -> pa.Table:
    keys, offsets = RaggedArray.of_strings(rows["keys"].combine_chunks())
    indexed_keys = keys.view(np.uint32).astype(np.int64) << 32
    indexed_keys |= np.arange(len(indexed_keys))
    indexed_keys.sort()
    is_duplicate = ~mark_run_starts(indexed_keys >> 32)
    candidate_indices = (
        indexed_keys[is_duplicate | np.roll(is_duplicate, -1)] & 0xFFFFFFFF
    )

    shards = rows["shard"].to_numpy()[
        np.searchsorted(offsets, 4 * candidate_indices, side="right") - 1
    ]
    buckets = shards << 32 | keys.view(np.uint32)[candidate_indices]
    tags = RaggedArray.of_strings(rows["tags"].combine_chunks()).values.view(np.int64)[
        candidate_indices
    ]
    order = np.lexsort((tags, buckets))
    order = order[mark_run_starts(buckets[order], tags[order])]
    is_duplicate = ~mark_run_starts(buckets[order])
    order = order[is_duplicate | np.roll(is_duplicate, -1)]
    return pa.table({"tag": tags[order], "bucket": buckets[order]})


def filter_by_shared_buckets(
    records: DataFrame, rows: DataFrame, signature_fn: SignatureFn, n_signatures: int
) -> DataFrame:
    """Return the `records` sharing at least `must_share` buckets with others, plus those `buckets`.

    `signature_fn` maps each batch of `rows` to record tags and the distinct signatures of each.
    `n_signatures` is the estimated total number of signatures.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, ceil(n_signatures / SHARD_SIGNATURES))

    def route_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tags, signatures in signature_fn(batch):
                yield from _route_to_shards(tags, signatures, n_shards)

    return (
        rows.mapInArrow(
            route_signatures, "route long, shard long, keys binary, tags binary"
        )
        .groupBy("route")
        .applyInArrow(_find_shared_buckets, "tag long, bucket long")
        .groupBy("tag")
        .agg(collect_set("bucket").alias("buckets"))
        .join(records, "tag")
        .where(array_size("buckets") >= col("must_share"))
    )
