"""Exact top-k search by inner product, over a table of M-tree pages.

Vectors are hash-partitioned into shards by id, so even identical vectors are distributed evenly.
Each shard becomes one tree. Every block of queries searches every tree, and only each query's top
`k` results per tree are shuffled.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from stallbook.llm import mtree
from stallbook.llm.flat import RaggedArray
from stallbook.llm.runtime import prepare, materialize_to_scratch

QUANTIZATION_SCALE = 256
SHARD_VALUES = 2**20
BLOCK_QUERIES = 4096

PAGE_SCHEMA = (
    "shard int, page long, sphere long, is_leaf boolean, targets array<long>, vectors array<long>,"
    " parent_distances array<double>, radii array<double>"
)


class Index(NamedTuple):
    """A sharded M-tree index: the `pages` of all trees and the number of `shards`."""

    pages: DataFrame
    shards: int


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return `vec_id` and an integer `vector` of `floor(scale * x)` for each `x` in `embedding`.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    inner products could overflow 64 bits. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
    return (
        embeddings.where(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(transform(scaled, lambda x: floor(x))).alias("vector"))
    )


def _assign_partition(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partitions(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width` (default: the maximum length)."""
    ragged = RaggedArray.of_lists(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), max(ragged.sizes.max(), width or 1)), np.int64)
    matrix[ragged.owners(), ragged.places()] = ragged.values
    return matrix[:, :width]


def build_index(
    vectors: DataFrame,
    shard_values: int = SHARD_VALUES,
    page_entries: int = mtree.PAGE_ENTRIES,
) -> Index:
    """Index vectors from `quantize_embeddings` in trees of about `shard_values` components each."""
    prepare(vectors.sparkSession)
    (n_values,) = vectors.agg(F.sum(array_size("vector") + 1)).first()
    n_shards = max(1, ceil((n_values or 0) / shard_values))

    def build_pages(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        tree = mtree.build_tree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_entries
        )
        return pa.Table.from_pylist(
            [
                {"shard": key[0], "page": page_id, "sphere": tree.sphere}
                | page._replace(vectors=page.vectors.ravel())._asdict()
                for page_id, page in enumerate(tree.pages)
            ]
        )

    pages = (
        vectors.withColumn("shard", _assign_partition(n_shards))
        .groupBy("shard")
        .applyInArrow(build_pages, PAGE_SCHEMA)
    )
    return Index(materialize_to_scratch(pages, "pages"), n_shards)


def _deserialize_tree(table: pa.Table) -> mtree.Tree:
    table = table.sort_by("page")
    columns = (
        RaggedArray.of_lists(table[name].combine_chunks()).lists()
        for name in mtree.Page._fields[1:]
    )
    pages = [
        mtree.Page(is_leaf, targets, vectors.reshape(len(targets), -1), *distances)
        for is_leaf, targets, vectors, *distances in zip(
            table["is_leaf"].to_pylist(), *columns
        )
    ]
    return mtree.Tree(pages, table["sphere"][0].as_py())


def search_top_k(
    index: Index, queries: DataFrame, k: int = 5, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` holds vectors from `quantize_embeddings`. The score is the inner product, with the
    shorter vector zero-padded. Ties are broken by the smaller `vec_id`. A query never matches its
    own id, and matches all other rows if there are fewer than `k`. The result is empty if there
    are no queries or the index is empty.
    """
    n_blocks = max(1, ceil(queries.count() / block_queries))

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, vec_ids, scores = np.empty((3, 0), np.int64)
        if pages.num_rows and block.num_rows:
            tree = _deserialize_tree(pages)
            block_query_ids = block["vec_id"].to_numpy()
            matrix = _to_matrix(block["vector"], tree.pages[0].vectors.shape[1])
            top_k = mtree.search(tree, matrix, block_query_ids, k)
            hits = np.nonzero(top_k.scores != mtree.NO_SCORE)
            query_ids = block_query_ids[hits[0]]
            vec_ids = top_k.ids[hits]
            scores = top_k.scores[hits]
        return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})

    replicated_pages = index.pages.withColumn("block", _explode_partitions(n_blocks))
    replicated_queries = queries.select(
        "vec_id",
        "vector",
        _assign_partition(n_blocks).alias("block"),
        _explode_partitions(index.shards).alias("shard"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicated_pages.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )
