"""An M-tree for exact maximum inner product search (Ciaccia, Patella and Zezula, VLDB 1997).

The inner product is not a metric, so each vector is augmented with an extra coordinate that places
it on a sphere. There, a query's Euclidean nearest neighbour has the highest inner product.
Distances are used only for pruning; results are ranked by exact integer inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 128
NO_SCORE = np.iinfo(np.int64).min + 1

# Pruning bounds are widened by this fraction of the maximum distance, well above rounding error.
TOLERANCE = 1e-6


class Page(NamedTuple):
    """A node of the tree. Page 0 is the root.

    Each entry stores a vector and its distance to the vector of the page's parent entry. In a leaf,
    the target is a row id. Otherwise it is a child page whose subtree is within the entry's radius.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


class Tree(NamedTuple):
    """The tree's `pages` and the squared radius of the `sphere` the augmented vectors lie on."""

    pages: list[Page]
    sphere: int


class Neighbours(NamedTuple):
    """Each query's top `ids` and `scores` in rank order; unused slots hold `NO_SCORE`."""

    ids: np.ndarray
    scores: np.ndarray
    products_computed: int


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - point))


def _clusters(
    points: np.ndarray, rows: np.ndarray, n_clusters: int
) -> Iterator[np.ndarray]:
    """Bisect `rows` between distant pivots into balanced clusters, even if points are identical."""
    if n_clusters == 1:
        yield rows
        return
    subset = points[rows]
    first_pivot_dists = _distances(
        subset, subset[_distances(subset, subset[0]).argmax()]
    )
    second_pivot_dists = _distances(subset, subset[first_pivot_dists.argmax()])
    sorted_rows = rows[
        np.argsort(first_pivot_dists - second_pivot_dists, kind="stable")
    ]
    split_idx = len(rows) * (n_clusters // 2) // n_clusters
    yield from _clusters(points, sorted_rows[:split_idx], n_clusters // 2)
    yield from _clusters(points, sorted_rows[split_idx:], n_clusters - n_clusters // 2)


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
) -> Tree:
    """Bulk-load a tree from one or more integer vectors."""
    sq_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    pages, queue = [], [(np.arange(len(ids)), None)]
    for rows, parent in queue:
        if is_leaf := len(rows) <= page_entries:
            entries = rows
            targets = ids[rows]
            radii = np.zeros(len(rows))
        else:
            n_clusters = min(page_entries, ceil(len(rows) / page_entries))
            entries = []
            targets = len(queue) + np.arange(n_clusters)
            radii = np.zeros(n_clusters)
            for i, cluster in enumerate(_clusters(points, rows, n_clusters)):
                members = points[cluster]
                entries.append(
                    cluster[_distances(members, members.mean(axis=0)).argmin()]
                )
                radii[i] = _distances(members, points[entries[-1]]).max()
                queue.append((cluster, entries[-1]))
        centre = np.zeros(points.shape[1]) if parent is None else points[parent]
        parent_dists = _distances(points[entries], centre)
        pages.append(Page(is_leaf, targets, vectors[entries], parent_dists, radii))
    return Tree(pages, int(sq_norms.max()))


def search(
    tree: Tree, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> Neighbours:
    """Return each query's top `k` matches by inner product, excluding its own id.

    Ties are broken by the smaller id. The queries traverse the tree as a batch, best first: the
    page with the smallest lower bound on its distance to any query is visited next, and is scanned
    only for the queries whose results it could still improve.
    """
    sq_norms = _squared_norms(queries).astype(np.float64)
    slack = TOLERANCE * (np.sqrt(sq_norms) + np.sqrt(tree.sphere))
    exact_as_floats = sq_norms.max() * tree.sphere < 2.0**104
    queries = queries.astype(np.float64 if exact_as_floats else np.int64)
    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), NO_SCORE)
    search_radii = np.full(len(queries), np.inf)

    def to_distances(active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(sq_norms[active, None] + tree.sphere - 2.0 * scores, 0)
        )

    def update_top_k(active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(ids == query_ids[active, None], NO_SCORE, scores)
        improved = scores.max(axis=1) >= best_scores[active, -1]
        active = active[improved]
        scores = np.hstack([best_scores[active], scores[improved]])
        ids = np.hstack([best_ids[active], np.tile(ids, (len(active), 1))])
        order = np.lexsort((ids, -scores))[:, :k]
        best_ids[active] = np.take_along_axis(ids, order, axis=1)
        best_scores[active] = np.take_along_axis(scores, order, axis=1)
        search_radii[active] = (
            to_distances(active, best_scores[active, -1:])[:, 0] + slack[active]
        )

    # The root's parent is the origin.
    tiebreaker, products_computed = count(1), 0
    heap = [(0.0, 0, 0, np.arange(len(queries)), np.sqrt(sq_norms), np.inf)]
    while heap:
        *_, page_id, active, parent_dists, radius = heapq.heappop(heap)
        page = tree.pages[page_id]
        in_range = parent_dists - radius <= search_radii[active]
        active, parent_dists = active[in_range], parent_dists[in_range]

        # Prune entries with the triangle inequality, using only precomputed distances.
        lower_bounds = (
            np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = lower_bounds <= search_radii[active, None]
        active, entries = active[is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )
        if not len(entries):
            continue
        scores = (queries[active] @ page.vectors[entries].T).astype(np.int64)
        products_computed += scores.size
        if page.is_leaf:
            update_top_k(active, page.targets[entries], scores)
            continue
        for entry, entry_dists in zip(entries, to_distances(active, scores).T):
            child = (page.targets[entry], active, entry_dists, page.radii[entry])
            heapq.heappush(
                heap, (entry_dists.min() - page.radii[entry], next(tiebreaker), *child)
            )
    return Neighbours(best_ids, best_scores, products_computed)
