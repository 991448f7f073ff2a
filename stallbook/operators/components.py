"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stallbook.storage.scratch import checkpoint_with_stats, write_scratch_table


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("winner")
        )
        .groupBy("node")
        .agg(min_by("winner", hash_node("winner")).alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "new_a"), "a")
        .join(representatives.toDF("b", "new_b"), "b")
        .where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to a representative of its `component`.

    Each iteration merges nodes into their representatives, which shrinks the graph by a constant
    factor in expectation, so even a long path takes a logarithmic number of iterations.
    """
    # Unlike a checkpoint, a table also resets Spark's size estimate, which each iteration would cube.
    edges = write_scratch_table(edges, "edges")
    labels, stats = checkpoint_with_stats(_choose_representatives(edges, seed))
    if not stats.size:
        return labels.limit(0)
    contracted_labels = connected_components(_contract_edges(edges, labels), seed + 1)
    return labels.join(
        contracted_labels.toDF("component", "merged_into"), "component", "left"
    ).select("node", coalesce("merged_into", "component").alias("component"))
