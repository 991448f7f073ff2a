"""Exact Jaccard comparison of shingle sets within a size-bounded block and between two blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.components import find_component_roots
from stallbook.llm.flat import RaggedArray, mark_run_starts, slice_by_weight

BLOCK_SHINGLES = 2**17

EDGE_SCHEMA = "a long, b long"
CLUSTER_EDGE_SCHEMA = (
    "tag long, anchor long, weight long, must_share long, set_ids array<long>,"
    f" sets array<array<long>>, {EDGE_SCHEMA}"
)


def compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of `sets` as a strictly upper triangular matrix.

    Rare values are counted pair by pair, and frequent values with a matrix product.
    """
    n_sets = len(sets.sizes)
    order = np.argsort(sets.values)
    starts = np.flatnonzero(mark_run_starts(sets.values[order]))
    inverted_index = RaggedArray(sets.owners()[order], np.append(starts, len(order)))
    is_frequent = inverted_index.sizes > max(2, n_sets // 32)

    rare_postings = inverted_index.take(
        np.flatnonzero((inverted_index.sizes > 1) & ~is_frequent)
    )
    paired_postings = rare_postings.take(rare_postings.owners())
    flat_indices = (
        np.repeat(rare_postings.values, paired_postings.sizes) * n_sets
        + paired_postings.values
    )
    sizes = np.bincount(flat_indices, minlength=n_sets**2).reshape(n_sets, n_sets)
    frequent_indices = np.flatnonzero(is_frequent)
    for chunk in map(
        inverted_index.take,
        np.array_split(frequent_indices, len(frequent_indices) // 4096 + 1),
    ):
        incidence = np.zeros((len(chunk.sizes), n_sets), np.float32)
        incidence[chunk.owners(), chunk.values] = 1
        sizes += (incidence.T @ incidence).astype(np.int64)
    return np.triu(sizes, 1)


def _find_similar_pairs(
    shingle_lists: pa.Array, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower index, higher index and Jaccard similarity of pairs that reach `percent`."""
    sets = RaggedArray.of_lists(shingle_lists)
    intersection_sizes = compute_intersection_sizes(sets)
    union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
    pair_indices = np.nonzero(100 * intersection_sizes >= percent * union_sizes)
    return *pair_indices, intersection_sizes[pair_indices] / union_sizes[pair_indices]


def _build_edges(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    return pa.table({"a": ids[roots], "b": ids}).filter(ids[roots] != ids)


def _compute_min_overlaps(sets: RaggedArray, percent: int) -> np.ndarray:
    """Return the minimum overlap of each set with any similar set, using 32-bit shingle hashes."""
    collisions = (
        sets.sizes
        - RaggedArray(sets.values.astype(np.uint32), sets.offsets).distinct().sizes
    )
    return -(-sets.sizes * percent // 100) - collisions


def _clusters(members: pa.RecordBatch, percent: int) -> pa.Table:
    members = members.sort_by("root")
    starts = np.flatnonzero(mark_run_starts(members["root"].to_numpy()))
    offsets = pa.array(np.append(starts, len(members)), pa.int32())
    min_overlaps = _compute_min_overlaps(
        RaggedArray.of_lists(members["shingles"]), percent
    )
    return pa.table(
        {
            "tag": members["set_id"].take(starts),
            "anchor": members["anchor"].take(starts),
            "weight": np.add.reduceat(members["weight"].to_numpy(), starts),
            "must_share": np.minimum.reduceat(min_overlaps, starts),
            "set_ids": pa.ListArray.from_arrays(offsets, members["set_id"]),
            "sets": pa.ListArray.from_arrays(offsets, members["shingles"]),
        }
    )


def _cluster_run(block: pa.RecordBatch, percent: int) -> pa.Table:
    all_ids = np.concatenate([block["set_id"], block["anchor"]])
    ids, first_indices, inverse_indices = np.unique(
        all_ids, return_index=True, return_inverse=True
    )
    sets = pa.concat_arrays([block["shingles"], block["anchor_shingles"]]).take(
        first_indices
    )
    roots = find_component_roots(len(ids), *_find_similar_pairs(sets, percent)[:2])
    block_with_roots = block.append_column(
        "root", pa.array(roots[inverse_indices[: len(block)]])
    )
    tables = [
        _clusters(block_with_roots.filter(block["at_home"]), percent),
        _build_edges(ids, roots),
    ]
    return pa.concat_tables(tables, promote_options="default")


def gather(
    followers: Iterable[pa.RecordBatch], percent: int, block_sets: int
) -> Iterator[pa.RecordBatch]:
    """Compare the sets in each block with each other and with their anchors.

    The input must be sorted by `anchor`. Yields batches in `CLUSTER_EDGE_SCHEMA`. A cluster holds
    the `at_home` sets of one connected component in a block, and its `weight` is how much of the
    `BLOCK_SHINGLES` capacity it uses. The edges preserve the connected components of the
    similarity graph, with at most one edge per set.
    """
    for batch in followers:
        set_sizes, anchor_sizes = (
            pc.list_value_length(batch[name]).to_numpy()
            for name in ("shingles", "anchor_shingles")
        )
        weights = np.maximum(
            set_sizes, -(-BLOCK_SHINGLES // block_sets), dtype=np.int64
        )
        weighted_batch = batch.append_column("weight", pa.array(weights))
        weights_with_anchors = weights + anchor_sizes * mark_run_starts(
            batch["anchor"].to_numpy()
        )
        for span in slice_by_weight(weights_with_anchors, BLOCK_SHINGLES):
            yield from _cluster_run(weighted_batch[span], percent).to_batches()


def _joined(
    tiles: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array, int]]:
    """Yield the concatenated ids and sets of each tile's two blocks, and the first block's size."""
    for batch in tiles:
        columns = (
            batch[name] for name in ("set_ids", "their_ids", "sets", "their_sets")
        )
        for left_ids, right_ids, left_sets, right_sets in zip(*columns):
            ids = np.concatenate([left_ids.values, right_ids.values])
            yield ids, pa.concat_arrays([left_sets.values, right_sets.values]), len(
                left_ids
            )


def connect_tiles(
    tiles: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield `EDGE_SCHEMA` edges spanning each tile's connected components, at most one per set."""
    for ids, sets, _ in _joined(tiles):
        yield from _build_edges(
            ids, find_component_roots(len(ids), *_find_similar_pairs(sets, percent)[:2])
        ).to_batches()


def list_links(
    tiles: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield `a`, `b` and `jaccard` for every similar pair across the two blocks of a tile.

    A tile may pair a block with itself.
    """
    for ids, sets, n_left in _joined(tiles):
        first, second, jaccard = _find_similar_pairs(sets, percent)
        is_cross_block = (first < n_left) & (second >= n_left)
        if ids[0] == ids[n_left]:
            is_cross_block &= first < second - n_left
        pairs = pa.record_batch({"a": ids[first], "b": ids[second], "jaccard": jaccard})
        yield pairs.filter(is_cross_block)
