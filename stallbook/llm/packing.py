"""Pack documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", ICML 2024). Token ids are binary, as returned by `bpe.encode` with `as_bytes=True`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
)

from stallbook.llm.bpe import TOKEN_ID_DTYPE
from stallbook.llm.runtime import prepare, materialize_to_scratch
from stallbook.operators.ordering import assign_row_numbers

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
SHARD_PIECES = 50_000


class OpenBins:
    """Open bins, indexed by remaining capacity with a segment tree.

    Leaf `r` holds `r` if any bin has exactly that much capacity left, and 0 otherwise. Each
    internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_id)
            self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` as (id, remaining capacity), or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._bins[remaining] else 0
        while node and self._most_room[node] != subtree_max:
            self._most_room[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most_room[node ^ 1])


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length, in order, to its best-fit bin and yield the bin id and offset."""
    bins, n_bins = OpenBins(capacity), 0
    for length in lengths:
        bin_id, remaining = bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins.put(bin_id, remaining - length)
        yield bin_id, capacity - remaining


def split_into_pieces(
    encoded: DataFrame, capacity: int = SEQUENCE_TOKENS, eos_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Append `eos_id` to each document's `ids` and split documents that exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids`. Only a document's first
    piece may be shorter than `capacity`. Null or empty `ids` yield one piece holding only `eos_id`.
    Rows are processed independently: duplicates yield duplicate pieces and a null `doc_id` is kept.
    """
    itemsize = TOKEN_ID_DTYPE.itemsize
    ids = concat(
        coalesce("ids", lit(b"")), lit(np.array(eos_id, TOKEN_ID_DTYPE).tobytes())
    )
    n_tokens = floor(octet_length("ids") / itemsize)
    last_piece = floor((n_tokens - 1) / capacity).cast("int")
    end = n_tokens - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    first_byte = (start * itemsize + 1).cast("int")
    n_bytes = ((end - start) * itemsize).cast("int")
    return (
        encoded.select("doc_id", ids.alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            col("ids").substr(first_byte, n_bytes).alias("ids"),
        )
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Pieces are sorted by descending `length`, then by `doc_id` and `piece`, and distributed
    round-robin to shards of at most `shard_pieces`. Every shard therefore has the corpus's length
    distribution, and packing shards independently costs about one extra sequence per shard. Python
    workers receive piece lengths, not token ids.

    Every row is assigned, including duplicates; empty input gives empty output. Raises `ValueError`
    if a length is null or outside 1 to `capacity`, which `split_into_pieces` never produces.
    """
    prepare(pieces.sparkSession)
    row_id = monotonically_increasing_id().alias("row_id")
    materialized = materialize_to_scratch(
        pieces.select(struct("*").alias("row"), row_id), "pieces"
    )
    ranked = assign_row_numbers(
        materialized.select("row_id", "row.length", "row.doc_id", "row.piece"),
        [desc("length"), "doc_id", "piece", "row_id"],
        "rank",
        fitting=count_if(col("length").between(1, capacity)),
    )
    if ranked.stats.fitting != ranked.size:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    n_shards = max(1, ceil(ranked.size / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bin_ids, offsets = np.array(
            list(pack_best_fit(shard["length"].to_pylist(), capacity))
        ).T
        sequence_ids = bin_ids * n_shards + key[0].as_py()
        return pa.table(
            {"row_id": shard["row_id"], "sequence_id": sequence_ids, "offset": offsets}
        )

    layout = (
        ranked.rows.select(
            "row_id", "length", "rank", (col("rank") % n_shards).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "row_id long, sequence_id long, offset long")
    )
    return (
        materialized.join(layout, "row_id")
        .withColumn("row", col("row").dropFields("sequence_id", "offset"))
        .select("row.*", "sequence_id", "offset")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
