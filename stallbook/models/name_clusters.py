"""Duplicate vendor detection by exact and fuzzy name matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    least,
    left,
    length,
    lit,
    md5,
    sequence,
    substr,
    translate,
    trim,
    xxhash64,
)

from stallbook.functions.measures import money_sum, coalesce_zero, revenue
from stallbook.operators.components import connected_components
from stallbook.operators.joins import materialize_lookup
from stallbook.storage.scratch import checkpoint

BLOCK_LENGTH = 64


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Build a 128-bit blocking key for each way to split a name by deleting 0 or 1 characters.

    Each key hashes the text before and after the split. Two names are within edit distance 1
    if and only if they share a key. The text outside the block containing the split is hashed
    once per block, which keeps the cost low for long names.
    """
    name, num_deleted, start, block, offset = map(
        col, ("name", "cut", "start", "block", "at")
    )
    block_starts = sequence(lit(0), length(name) - num_deleted, lit(BLOCK_LENGTH))
    prefix = left(name, start)
    suffix = substr(name, start + num_deleted + BLOCK_LENGTH + 1)
    offsets = sequence(
        lit(0), least(length(block) - num_deleted, lit(BLOCK_LENGTH - 1))
    )
    key_parts = (
        col("outside"),
        offset,
        left(block, offset),
        substr(block, offset + num_deleted + 1),
    )
    return (
        names.withColumn("cut", explode(lit([0, 1])))
        .withColumn("start", explode(block_starts))
        .select(
            "name_id",
            num_deleted,
            md5(concat_ws(":", start, prefix, suffix)).alias("outside"),
            substr(name, start + 1, num_deleted + BLOCK_LENGTH).alias("block"),
        )
        .withColumn("at", explode(offsets))
        .select(
            "name_id",
            xxhash64(*key_parts).alias("key_1"),
            xxhash64(*reversed(key_parts)).alias("key_2"),
        )
    )


def _build_match_edges(names: DataFrame) -> DataFrame:
    """Build enough edges to connect all distinct names within edit distance 1.

    Names that share a blocking key all match, so each is linked to the lowest id rather than
    pairwise. They differ by one character, so the alphabet size bounds the names per key.
    """
    min_name_id = F.min("name_id").over(Window.partitionBy("key_1", "key_2"))
    edges = _build_blocking_keys(names).select(
        min_name_id.alias("a"), col("name_id").alias("b")
    )
    return edges.where(col("a") != col("b")).distinct()


def clusters(vendors: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each vendor's cluster id (the lowest vendor id), cluster size and cluster revenue.

    Names are normalised by trimming spaces and lowercasing A-Z. Names within edit distance 1
    match, and each cluster is a connected component of the match graph. Empty names never
    match.
    """
    normalised_name = translate(trim("vendor_name"), ascii_uppercase, ascii_lowercase)
    normalised = vendors.select(
        "vendor_id", coalesce(normalised_name, lit("")).alias("name")
    )
    named = normalised.where(col("name") != "")
    unnamed = normalised.where(col("name") == "")
    names = checkpoint(named.groupBy("name").agg(F.min("vendor_id").alias("name_id")))
    components = connected_components(_build_match_edges(names)).toDF(
        "name_id", "component"
    )

    members = checkpoint(
        named.join(names, "name")
        .join(components, "name_id", "left")
        .select("vendor_id", coalesce("component", "name_id").alias("component"))
        .union(unnamed.select("vendor_id", "vendor_id"))
        .join(sales.groupBy("vendor_id").agg(revenue()), "vendor_id", "left")
    )
    cluster_totals = members.groupBy("component").agg(
        F.min("vendor_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        coalesce_zero(money_sum("revenue")).alias("cluster_revenue"),
    )
    return members.join(materialize_lookup(cluster_totals), "component").drop(
        "component", "revenue"
    )
