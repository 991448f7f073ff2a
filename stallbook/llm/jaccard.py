"""An exact self-join of texts on the Jaccard similarity of their word shingles.

1. Deduplicate texts with identical shingle sets.
2. Select as candidates the sets that share enough PartEnum signatures with other sets.
3. Cluster candidates around the most central sets in their buckets and compare them in
   bounded-size blocks. This connects a near-duplicate group of any size in linear time.
4. Run an exact block-by-block comparison of the clusters that could still be linked. No bucket
   is ever loaded into a single task or exploded into one row per pair.

Shingles are compared by 64-bit hash, and whole sets by 128-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    max_by,
    mode,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stallbook.llm import cluster_pairs, partenum, set_blocks
from stallbook.llm.components import find_connected_components
from stallbook.llm.corpus import text_key, sanitize_text
from stallbook.llm.flat import RaggedArray, iter_text_chunks
from stallbook.llm.runtime import (
    broadcast_if_few_rows,
    materialize_narrow_lookup,
    prepare,
    materialize_to_scratch,
)
from stallbook.llm.signature_buckets import filter_by_shared_buckets

CHUNK_BYTES = 2**21

# Number of buckets per set that vote on its anchors. Affects performance only, not results.
VOTING_BUCKETS = 16


def _map_shingle_sets(
    schema: str, width: int, transform: Callable[[RaggedArray], pa.Array]
) -> Column:
    """Apply `transform` to the shingle sets of the `text` column."""

    @arrow_udf(schema)
    def shingle_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, CHUNK_BYTES)
        return pa.concat_arrays(
            [transform(partenum.build_shingle_sets(chunk, width)) for chunk in chunks]
        )

    return shingle_udf("text")


def _compute_text_signatures(
    rows: pa.RecordBatch, width: int, percent: int
) -> Iterator[tuple]:
    for texts in iter_text_chunks(rows["text"], CHUNK_BYTES):
        sets = partenum.build_shingle_sets(texts, width)
        tags, unique_indices = np.unique(
            partenum.compute_fingerprints(sets)[0], return_index=True
        )
        yield tags, partenum.compute_signatures(
            sets.take(unique_indices), percent
        ).hashes


@dataclass(frozen=True, eq=False)
class JaccardJoin:
    """Links `docs` whose `width`-word shingle sets have Jaccard similarity of at least `percent`%.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `width` words is
    a single shingle. Null or blank texts have no shingles and never match. Repeated rows are
    treated as ordinary duplicates. Rows with a null `doc_id` are included, but never represent a
    group that has a non-null id. Other columns are ignored, and empty input gives empty output.
    `block_sets` limits the number of sets per block and does not affect results.
    """

    docs: DataFrame
    width: int = 5
    percent: int = 75
    block_sets: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("the width must be positive and the percent from 1 to 100")
        prepare(self.docs.sparkSession)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each input row.

        `component_id` is the smallest id in the row's connected component. `class_id` is the
        smallest id with an identical shingle set, and identifies that set in `links`.
        """
        return self._grouped.select(
            "key.doc_id",
            "n_shingles",
            col("keeper.doc_id").alias("component_id"),
            col("first.doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as `class_a` < `class_b`, with `jaccard`.

        A group of n near-duplicates can have O(n^2) pairs; `components` avoids enumerating them.
        """
        blocks = cluster_pairs.build_candidate_blocks(
            self._clusters, known=self._early_edges.limit(0)
        )
        list_links = partial(set_blocks.list_links, percent=self.percent)
        classes = self._candidates.select("set_id", "first")
        return (
            cluster_pairs.tiles(blocks)
            .union(cluster_pairs.build_self_join_tiles(self._clusters))
            .mapInArrow(list_links, f"{set_blocks.EDGE_SCHEMA}, jaccard double")
            .join(classes.toDF("a", "first_a"), "a")
            .join(classes.toDF("b", "first_b"), "b")
            .select(
                least("first_a", "first_b").key.doc_id.alias("class_a"),
                greatest("first_a", "first_b").key.doc_id.alias("class_b"),
                "jaccard",
            )
            .distinct()
        )

    def keep_one_per_group(self) -> DataFrame:
        """Deduplicate to one row per component, keeping the smallest id and the input schema."""
        is_representative = (col("key") == col("keeper")).alias("kept")
        key_counts = self._grouped.groupBy("key", is_representative).count()
        duplicate_keys = materialize_to_scratch(
            key_counts.where(~col("kept") | (col("count") > 1)), "affected"
        )
        keyed_docs = self.docs.select(struct("*").alias("doc"), text_key().alias("key"))
        repeated_docs = keyed_docs.join(
            broadcast_if_few_rows(duplicate_keys.where("kept")), "key", "left_semi"
        )
        unique_docs = keyed_docs.join(
            broadcast_if_few_rows(duplicate_keys), "key", "left_anti"
        )
        return unique_docs.select("doc.*").union(
            repeated_docs.dropDuplicates(["key"]).select("doc.*")
        )

    @property
    def _texts(self) -> DataFrame:
        return self.docs.select(text_key().alias("key"), sanitize_text().alias("text"))

    @cached_property
    def _members(self) -> DataFrame:
        """Each row's `key`, with the fingerprints and size statistics of its shingle set."""
        percent = self.percent
        fields = ("tag", "check", "n_shingles", "n_signatures", "must_share")

        def profile_sets(sets: RaggedArray) -> pa.Array:
            hashes, min_shared = partenum.compute_signatures(sets, percent)
            values = (
                *partenum.compute_fingerprints(sets),
                sets.sizes,
                hashes.sizes,
                min_shared,
            )
            return pa.StructArray.from_arrays(values, fields)

        profile_col = _map_shingle_sets(
            ", ".join(f"{name} long" for name in fields), self.width, profile_sets
        )
        profiles = self._texts.select("key", profile_col.alias("profile"))
        return materialize_to_scratch(profiles.select("key", "profile.*"), "members")

    @property
    def _sets(self) -> DataFrame:
        """Distinct non-empty sets, with their smallest key (`first`) and row count (`copies`)."""
        nulls_last_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
        return (
            self._members.where(col("n_shingles") > 0)
            .groupBy(*self._members.drop("key").columns)
            .agg(F.min(nulls_last_key).alias("first"), count("*").alias("copies"))
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """Sets that may match another set, with a `set_id` and their `voting` buckets.

        A set's `centrality` is the fraction of its signatures that it shares with other sets.
        """
        compute_signatures = partial(
            _compute_text_signatures, width=self.width, percent=self.percent
        )
        (n_signatures,) = self._members.agg(zeroifnull(F.sum("n_signatures"))).first()
        tie_break = col("check") / 2.0**90
        candidates = filter_by_shared_buckets(
            self._sets, self._texts.select("text"), compute_signatures, n_signatures
        ).withColumns(
            {
                "set_id": monotonically_increasing_id(),
                "centrality": array_size("buckets") / col("n_signatures") + tie_break,
                "voting": F.slice(sort_array("buckets"), 1, VOTING_BUCKETS),
            }
        )
        return materialize_to_scratch(candidates.drop("buckets"), "candidates")

    def _anchors(self) -> DataFrame:
        """Assign a `home` anchor and a `hub` anchor to each candidate.

        Each bucket votes for its most central set. `hub` is the set chosen by the candidate's
        largest bucket. `home` is the same set unless another has at least half of the votes.
        Comparing against both connects groups that are split across several `home` anchors.
        """
        votes = self._candidates.select(
            "set_id", "centrality", explode("voting").alias("bucket")
        )
        pivots = votes.groupBy("bucket").agg(
            max_by("set_id", "centrality").alias("pivot"), count("*").alias("voters")
        )
        pivot_votes = collect_list("pivot")
        top_pivot = mode("pivot", deterministic=True)
        has_enough_votes = 2 * array_size(
            array_remove(pivot_votes, top_pivot)
        ) <= count("*")
        hub = max_by("pivot", "voters")
        return (
            votes.join(materialize_narrow_lookup(pivots), "bucket")
            .groupBy("set_id")
            .agg(
                when(has_enough_votes, top_pivot).otherwise(hub).alias("home"),
                hub.alias("hub"),
            )
        )

    @cached_property
    def _gathered(self) -> DataFrame:
        """Candidate clusters in `set_blocks.CLUSTER_EDGE_SCHEMA`; no other shingles are stored."""
        candidate_keys = broadcast_if_few_rows(
            self._candidates.select("first.key", "set_id", "must_share")
        )
        shingles = _map_shingle_sets(
            "array<long>", self.width, RaggedArray.to_lists
        ).alias("shingles")
        sets = self._texts.join(candidate_keys, "key").select(
            "set_id", "must_share", shingles
        )
        sets = materialize_to_scratch(
            sets.dropDuplicates(["set_id"]).join(self._anchors(), "set_id"), "shingles"
        )
        anchors = sets.select("set_id", "shingles").toDF("anchor", "anchor_shingles")
        build_clusters = partial(
            set_blocks.gather, percent=self.percent, block_sets=self.block_sets
        )
        clusters_and_edges = (
            sets.withColumn("anchor", explode(array_distinct(array("home", "hub"))))
            .withColumn("at_home", col("anchor") == col("home"))
            .join(anchors.hint("merge"), "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(build_clusters, set_blocks.CLUSTER_EDGE_SCHEMA)
        )
        return materialize_to_scratch(clusters_and_edges, "clusters")

    @property
    def _clusters(self) -> DataFrame:
        return self._gathered.where(col("tag").isNotNull())

    @property
    def _early_edges(self) -> DataFrame:
        return self._gathered.where(col("tag").isNull()).select("a", "b")

    def _groups(self) -> DataFrame:
        """Return the connected component (`group`) of each linked `set_id`."""
        initial_components = find_connected_components(self._early_edges)
        tiles = cluster_pairs.tiles(
            cluster_pairs.build_candidate_blocks(
                self._clusters, known=initial_components
            )
        )
        connect_tiles = partial(set_blocks.connect_tiles, percent=self.percent)
        cross_cluster_edges = tiles.mapInArrow(connect_tiles, set_blocks.EDGE_SCHEMA)
        return find_connected_components(
            cross_cluster_edges.union(initial_components)
        ).toDF("set_id", "group")

    @cached_property
    def _grouped(self) -> DataFrame:
        """`_members` with the representative keys of their set (`first`) and group (`keeper`)."""
        fingerprint_cols = ["tag", "check"]
        linked_sets = self._candidates.join(
            broadcast_if_few_rows(self._groups()), "set_id"
        )
        representatives = materialize_narrow_lookup(
            linked_sets.groupBy("group").agg(F.min("first").alias("keeper"))
        )
        representative_by_set = linked_sets.join(representatives, "group").select(
            *fingerprint_cols, "keeper"
        )
        duplicate_sets = (
            self._sets.join(representative_by_set, fingerprint_cols, "left")
            .where(col("keeper").isNotNull() | (col("copies") > 1))
            .select(*fingerprint_cols, "first", "keeper")
        )
        return self._members.join(
            materialize_narrow_lookup(duplicate_sets), fingerprint_cols, "left"
        ).select(
            "key",
            "n_shingles",
            coalesce("first.key", "key").alias("first"),
            coalesce("keeper.key", "first.key", "key").alias("keeper"),
        )
