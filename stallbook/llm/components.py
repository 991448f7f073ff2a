"""Connected components by iterative graph contraction over bounded partitions.

Edges are hashed into partitions that fit in one task, and each partition computes its local
components. Each node is then merged into its lowest-hash representative across partitions, which
shrinks the graph by at least a constant factor. Iteration stops when a single partition remains.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from stallbook.llm.flat import splitmix64
from stallbook.llm.runtime import prepare, materialize_to_scratch

EDGES_PER_PARTITION = 1_000_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node in `range(n_nodes)`, return the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    endpoints = np.stack([src, dst])
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def find_connected_components(
    edges: DataFrame, part_edges: int = EDGES_PER_PARTITION, seed: int = 0
) -> DataFrame:
    """Map each integer `node` of the undirected edges (`a`, `b`) to its `component` root node."""
    prepare(edges.sparkSession)
    edges = materialize_to_scratch(edges.select("a", "b"), "edges")
    n_partitions = max(1, ceil(edges.count() / part_edges))

    def find_local_components(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        hashes = splitmix64(splitmix64(endpoints) + np.uint64(seed)).view(np.int64)
        hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(len(hashes), *inverse.reshape(2, -1))
        return pa.table(
            {"node": nodes, "component": nodes[roots], "draw": hashes[roots]}
        )

    labels = (
        edges.withColumn("part", pmod(xxhash64("a", "b"), lit(n_partitions)))
        .groupBy("part")
        .applyInArrow(find_local_components, "node long, component long, draw long")
    )
    if n_partitions == 1:
        return materialize_to_scratch(labels.drop("draw"), "components")

    representative = min_by("component", "draw").alias("component")
    labels = materialize_to_scratch(
        labels.groupBy("node").agg(representative), "components"
    )
    contracted = (
        edges.join(labels.toDF("a", "new_a"), "a")
        .join(labels.toDF("b", "new_b"), "b")
        .where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
    merged = find_connected_components(contracted, part_edges, seed + 1).toDF(
        "component", "merged_into"
    )
    component = coalesce("merged_into", "component").alias("component")
    return materialize_to_scratch(
        labels.join(merged, "component", "left").select("node", component), "components"
    )
