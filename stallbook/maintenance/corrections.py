"""Upsert corrected transactions, which the insert-only load ignores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from stallbook.functions.clock import distinct_days
from stallbook.functions.measures import coalesce_zero
from stallbook.operators.joins import sparse_join
from stallbook.operators.ordering import assign_row_numbers
from stallbook.plans.loaded_ids import sync_loaded_ids
from stallbook.plans.merge import last_surrogate_key, find_match_candidates
from stallbook.plans.steps import run_concurrently
from stallbook.plans.time_dimension import add_times
from stallbook.plans.warehouse import Warehouse, build_fact_metadata
from stallbook.schemas import DATED_SALE, FACT_SALES
from stallbook.sources.sales import latest_deliveries, valid_sales
from stallbook.storage.scratch import checkpoint, checkpoint_with_stats
from stallbook.storage.table import Snapshot


def correct(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert each transaction's latest valid delivery into the fact table and return the changes.

    The result has `transaction_id`, `outcome` ('inserted' or 'updated') and `previous_amount`.
    An updated fact keeps its `sale_id`. Only date partitions containing an incoming id are read.
    Those with outdated facts are rewritten in the same commit that adds the new rows, so a fact
    whose date changes never appears in two partitions. Their unchanged facts are copied to the new
    files, mostly without a shuffle.
    """
    facts = warehouse.create().fact_sales.snapshot()
    loaded_ids = sync_loaded_ids(warehouse.loaded_ids, facts)
    changes, stats = checkpoint_with_stats(
        _detect_changes(facts, loaded_ids, deliveries),
        days=distinct_days(),
        outdated_days=distinct_days("previous_date"),
        gained=coalesce_zero(F.sum("amount")) - coalesce_zero(F.sum("previous_amount")),
        highest_id=F.max("transaction_id"),
    )
    if stats.size:
        updates = changes.where("outcome = 'updated'")
        inserts = changes.where("outcome = 'inserted'")
        date_changes = updates.where(col("sale_date") != col("previous_date"))
        outdated_folders = facts.folders_of(stats.outdated_days)
        existing_facts = facts.read_folders(outdated_folders)
        outdated_ids = updates.select("transaction_id")
        time_lookup, keyed_inserts, unchanged_facts, _ = run_concurrently(
            warehouse.spark,
            lambda: add_times(warehouse.dim_time, changes, stats.size, stats.days),
            lambda: assign_row_numbers(
                inserts, ["transaction_id"], "sale_id", after=last_surrogate_key(facts)
            ),
            lambda: sparse_join(
                existing_facts,
                outdated_ids,
                "transaction_id",
                "left_anti",
                facts.arrange,
            ),
            lambda: loaded_ids.commit(date_changes),
        )
        upserts = time_lookup.joined_to(updates.unionByName(keyed_inserts.rows)).select(
            *FACT_SALES.names
        )
        facts.commit(
            unchanged_facts.unionByName(
                upserts if time_lookup.arranges else facts.arrange(upserts, stats.size)
            ),
            replacing=outdated_folders,
            notes=build_fact_metadata(
                facts, keyed_inserts.size, stats.gained, stats.highest_id
            ),
            arranged=True,
        )
    return changes.select("transaction_id", "outcome", "previous_amount")


def _prune_fact_partitions(
    facts: Snapshot, loaded_ids: Snapshot, batch: DataFrame
) -> Snapshot:
    """Prune `facts` to the date partitions that may contain a transaction from `batch`."""
    matched_ids = find_match_candidates(loaded_ids, batch).join(
        batch, "transaction_id", "left_semi"
    )
    days, null_date_count = matched_ids.agg(
        distinct_days(), count_if(col("sale_date").isNull())
    ).first()
    # Ids stored without a date could be in any partition, so they prevent pruning.
    return (
        facts
        if null_date_count
        else replace(facts, folders=frozenset(facts.folders_of(days)))
    )


def _detect_changes(
    facts: Snapshot, loaded_ids: Snapshot, deliveries: DataFrame
) -> DataFrame:
    """Return the latest valid deliveries that are new or differ from their existing fact."""
    latest = checkpoint(
        latest_deliveries(valid_sales(deliveries)).select(*DATED_SALE.names)
    )
    sale_struct = struct(*DATED_SALE.names)
    candidate_facts = find_match_candidates(
        _prune_fact_partitions(facts, loaded_ids, latest), latest
    )
    existing_facts = candidate_facts.select(
        "transaction_id", "sale_id", sale_struct.alias("before")
    )
    return (
        latest.join(existing_facts, "transaction_id", "left")
        .where(~sale_struct.eqNullSafe(col("before")))
        .select(
            *DATED_SALE.names,
            "sale_id",
            when(col("sale_id").isNull(), "inserted")
            .otherwise("updated")
            .alias("outcome"),
            col("before.sale_date").alias("previous_date"),
            col("before.amount").alias("previous_amount"),
        )
    )


def with_outcome(
    facts: DataFrame, changes: DataFrame, previous_snapshot: Snapshot
) -> DataFrame:
    """Add the `outcome` of `correct` and the `previous_amount` to every fact.

    Inserted facts have surrogate keys above those in `previous_snapshot`, so only updates are joined.
    """
    updates = changes.where("outcome = 'updated'")
    is_new = col("sale_id") > last_surrogate_key(previous_snapshot)
    outcome = coalesce("outcome", when(is_new, "inserted").otherwise("unchanged"))
    unchanged_amount = when(outcome == "unchanged", col("amount"))
    return sparse_join(facts, updates, "transaction_id", "left").withColumns(
        {
            "outcome": outcome,
            "previous_amount": unchanged_amount.otherwise(col("previous_amount")),
        }
    )
