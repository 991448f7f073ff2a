"""Generate candidate pairs among clusters of shingle sets, with no false negatives.

A cluster remains a candidate only if enough of its shingles occur in other clusters, which prunes
texts that share only boilerplate. Candidates are grouped into blocks, and two blocks are compared
if they share one of their rarer shingles. Blocks already known to be connected are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.flat import RaggedArray
from stallbook.llm.runtime import materialize_narrow_lookup, materialize_to_scratch
from stallbook.llm.set_blocks import BLOCK_SHINGLES
from stallbook.llm.signature_buckets import filter_by_shared_buckets
from stallbook.storage.scratch import checkpoint

# A cluster of at least this weight shares a block only with clusters in the same component.
LARGE_CLUSTER_THRESHOLD = BLOCK_SHINGLES // 16


def _iter_cluster_shingles(
    clusters: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    values, offsets = RaggedArray.of_lists(clusters["sets"].flatten())
    cluster_offsets = RaggedArray.of_lists(clusters["set_ids"]).offsets
    yield clusters["tag"].to_numpy(), RaggedArray(
        values.view(np.uint64), offsets[cluster_offsets]
    ).distinct()


def _find_candidate_clusters(clusters: DataFrame) -> DataFrame:
    """Return the clusters that may have a match, with the `buckets` to search for it.

    Uses prefix filtering: a cluster that must share n shingles with any match can skip its
    n - 1 most frequent shingles.
    """
    (n_shingles,) = clusters.agg(zeroifnull(F.sum("weight"))).first()
    metadata = clusters.select("tag", "anchor", "weight", "must_share")
    shingle_sets = clusters.select("tag", "set_ids", "sets")
    overlapping = checkpoint(
        filter_by_shared_buckets(
            metadata, shingle_sets, _iter_cluster_shingles, n_shingles
        )
    )
    cluster_buckets = overlapping.withColumn("bucket", explode("buckets"))
    bucket_counts = cluster_buckets.groupBy("bucket").count().where(col("count") > 1)
    prefix_length = (array_size("ranked") - col("must_share") + 1).cast("int")
    return (
        cluster_buckets.join(materialize_narrow_lookup(bucket_counts), "bucket")
        .groupBy(*metadata.columns)
        .agg(sort_array(collect_list(struct("count", "bucket"))).alias("ranked"))
        .where(prefix_length > 0)
        .select(
            "tag",
            "anchor",
            "weight",
            F.slice("ranked.bucket", 1, prefix_length).alias("buckets"),
        )
    )


def build_candidate_blocks(clusters: DataFrame, known: DataFrame) -> DataFrame:
    """Partition the candidate `clusters` into blocks whose members have the same anchor.

    Each `block` has `set_ids`, `sets`, `buckets` and a `family`. The family is the `known`
    component shared by all of its sets or, for a mixed block, the block's own negative id.
    """

    def flatten_field(field: str) -> Column:
        return flatten(f"clusters.{field}").alias(field)

    component_if_large = when(
        col("weight") >= LARGE_CLUSTER_THRESHOLD, col("component")
    )
    labelled = _find_candidate_clusters(clusters).join(
        known.toDF("tag", "component"), "tag", "left"
    )
    keyed = checkpoint(
        labelled.withColumn(
            "pile", struct("anchor", component_if_large.alias("component"))
        )
    )
    block_counts = keyed.groupBy("pile").agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    )
    needs_own_block = 2 * col("weight") >= BLOCK_SHINGLES
    block_number = when(needs_own_block, -1 - col("tag")).otherwise(
        pmod(xxhash64("tag"), "blocks")
    )
    blocks = (
        keyed.join(materialize_narrow_lookup(block_counts), "pile")
        .join(clusters.select("tag", "set_ids", "sets"), "tag")
        .groupBy("pile", block_number.alias("number"))
        .agg(
            (-1 - F.min("tag")).alias("block"),
            collect_list(struct("set_ids", "sets", "buckets")).alias("clusters"),
        )
    )
    family = coalesce("pile.component", "block").alias("family")
    flattened_cols = map(flatten_field, ("set_ids", "sets", "buckets"))
    return materialize_to_scratch(
        blocks.select("block", family, *flattened_cols), "blocks"
    )


def _find_candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return (`block`, `partner`) pairs that differ in `family` and may contain a match."""
    block_keys = blocks.select(
        "block", "family", explode(array_distinct("buckets")).alias("key")
    )
    family_keys = block_keys.select("key", col("family").alias("other")).distinct()
    candidate_families = materialize_narrow_lookup(
        block_keys.join(family_keys, "key")
        .where(col("family") != col("other"))
        .select("block", "family", "other")
        .distinct()
    )
    return (
        candidate_families.where(col("family") < col("other"))
        .join(
            candidate_families.toDF("partner", "other", "family"), ["family", "other"]
        )
        .select("block", "partner")
    )


def build_self_join_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block or cluster that compares its sets with each other."""
    return blocks.selectExpr(
        "set_ids", "sets", "set_ids AS their_ids", "sets AS their_sets"
    )


def tiles(blocks: DataFrame) -> DataFrame:
    """Pair the blocks from `build_candidate_blocks` that need to be compared.

    Each row has `set_ids` and `sets` for one side, and `their_ids` and `their_sets` for the other.
    """
    left = blocks.select("block", "set_ids", "sets")
    right = left.toDF("partner", "their_ids", "their_sets")
    pairs = (
        _find_candidate_block_pairs(blocks)
        .join(left, "block")
        .join(right, "partner")
        .drop("block", "partner")
    )
    return pairs.unionByName(
        build_self_join_tiles(blocks.where(col("family") == col("block")))
    )
