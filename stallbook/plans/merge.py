"""Insert-only merges: incoming rows whose key already exists are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stallbook.operators.joins import build_id_range_filter, prefilter_by_keys
from stallbook.operators.selection import first_per_key
from stallbook.schemas import conform_to_schema
from stallbook.storage.scratch import checkpoint_with_stats
from stallbook.storage.table import Snapshot, Table


def row_count(snapshot: Snapshot) -> int:
    """Return the row count of a catalog or star schema table from its metadata."""
    return snapshot.notes.get("rows", 0)


def last_surrogate_key(snapshot: Snapshot) -> int:
    """Return the last assigned surrogate key. Only a migration leaves gaps in the sequence."""
    return row_count(snapshot) + snapshot.notes.get("skipped_keys", 0)


def max_id_after_merge(snapshot: Snapshot, incoming_max_id: int) -> int:
    """Return the table's highest transaction id after merging ids up to `incoming_max_id`."""
    return max(incoming_max_id, snapshot.notes.get("highest_id", incoming_max_id))


def find_match_candidates(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Return a small superset of the existing rows that share a transaction id with `batch_df`.

    Only late-arriving and replayed ids need a lookup, so the table is not read if there are none.
    """
    if snapshot.folders:
        may_exist = col("transaction_id") <= snapshot.notes["highest_id"]
        lookup_ids_df = batch_df.select("transaction_id").where(may_exist)
        range_filter = build_id_range_filter(lookup_ids_df, "transaction_id")
        if range_filter.size:
            in_range_df = snapshot.read().where(range_filter.condition)
            return prefilter_by_keys(
                in_range_df,
                lookup_ids_df,
                range_filter.size,
                snapshot.notes.get("rows"),
            )
    return snapshot.read_folders([])


def filter_new_transactions(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Return the rows with a new transaction id. Ids above the stored maximum skip the anti join."""
    if not snapshot.folders:
        return batch_df
    may_exist = coalesce(
        col("transaction_id") <= snapshot.notes["highest_id"], lit(False)
    )
    late_df = batch_df.where(may_exist).join(
        find_match_candidates(snapshot, batch_df), "transaction_id", "left_anti"
    )
    return batch_df.where(~may_exist).unionByName(late_df)


def insert_new_transactions(
    table: Table, df: DataFrame, merge_keys: Sequence[str] = ("transaction_id",)
) -> int:
    """Insert rows with a new key, creating `table` if needed. Return the input row count.

    `df` must be unique on `merge_keys`, which must include `transaction_id`. Composite keys are
    compared null-safely.
    """
    snapshot = table.create().snapshot()
    df, stats = checkpoint_with_stats(df, highest_id=F.max("transaction_id"))
    if stats.size:
        join_key = (
            struct(*merge_keys) if len(merge_keys) > 1 else col(merge_keys[0])
        ).alias("_key")
        snapshot.commit(
            df.select(join_key, "*").join(
                find_match_candidates(snapshot, df).select(join_key),
                "_key",
                "left_anti",
            ),
            notes={"highest_id": max_id_after_merge(snapshot, stats.highest_id)},
            at_most=stats.size,
        )
    return stats.size


def add_catalog_entries(catalog: Table, entries: DataFrame) -> None:
    """Insert entries with a new id (the catalog's first column), creating `catalog` if needed."""
    key, *attributes = catalog.schema.names
    snapshot = catalog.create().snapshot()
    incoming_df = conform_to_schema(entries, catalog.schema, "the catalog").dropna(
        subset=[key]
    )
    new_df, stats = checkpoint_with_stats(
        first_per_key(incoming_df, key, attributes).join(
            snapshot.read(), key, "left_anti"
        )
    )
    if stats.size:
        snapshot.commit(
            new_df, notes={"rows": row_count(snapshot) + stats.size}, arranged=True
        )
