"""Incremental warehouse refresh from a full sales log, using change detection.

The extract watermark cannot be used here because a late-arriving sale may have any id. Instead,
the warehouse tracks the input it has already processed:

- For a store, it records the table version and reads only the folders added since.
- For any other log, it records a digest per id range. A single two-column scan, which shuffles
  one row per range, identifies the changed ranges. Only those are parsed, materialized and loaded.

In both cases the state is committed after the facts, so a failure between the two commits only
causes some rows to be reprocessed.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.operators.joins import broadcast_if_small
from stallbook.plans.load import (
    Batch,
    LoadResult,
    build_catalog_steps,
    load,
    load_batch,
    materialize_batch,
)
from stallbook.plans.steps import run_concurrently
from stallbook.plans.warehouse import Warehouse
from stallbook.sources.sales import as_transactions
from stallbook.storage.scratch import checkpoint_with_stats
from stallbook.storage.table import Snapshot

RANGE_BITS = 14

# A snapshot of a store's transactions table, or a DataFrame of transactions with unique ids.
Log = Snapshot | DataFrame


def refresh(
    warehouse: Warehouse, log: Log, vendors: DataFrame, products: DataFrame
) -> LoadResult:
    """Load `log` incrementally, with the same result as a full `load`.

    The one difference is that a rejected row with an unchanged id and timestamp is not quarantined
    again just because another column has changed.
    """
    seen = warehouse.create().loaded_ranges.snapshot()
    load_changes = (
        _load_new_folders if isinstance(log, Snapshot) else _load_changed_ranges
    )
    return load_changes(warehouse, seen, log, vendors, products)


def _log_fingerprint(log: Snapshot) -> str:
    return hashlib.sha256("\n".join(sorted(log.folders)).encode()).hexdigest()


def _load_new_folders(
    warehouse: Warehouse, seen: Snapshot, log: Snapshot, *catalogs: DataFrame
) -> LoadResult:
    previous_snapshot = log.table.snapshot(
        min(seen.notes.get("store_version", 1), log.version)
    )
    is_same_store = seen.notes.get("store") == _log_fingerprint(previous_snapshot)
    folders = log.folders - previous_snapshot.folders if is_same_store else log.folders
    result = load(warehouse, log.read_folders(folders), *catalogs, unique_ids=True)
    reject_count = result.rejected_rows + (
        seen.notes["store_rejects"] if is_same_store else 0
    )
    metadata = {
        "store": _log_fingerprint(log),
        "store_version": log.version,
        "store_rejects": reject_count,
    }
    seen.publish([], notes=metadata)
    return result._replace(rejected_rows=reject_count)


def _load_changed_ranges(
    warehouse: Warehouse, seen: Snapshot, log: DataFrame, *catalogs: DataFrame
) -> LoadResult:
    (batch, unchanged_reject_count), *_ = run_concurrently(
        warehouse.spark,
        partial(_find_changed_ranges, log, seen),
        *build_catalog_steps(warehouse, *catalogs),
    )
    if batch is None:
        return LoadResult(unchanged_reject_count, new_times=0, new_facts=0)
    reject_count = count_if(col("sale_time").isNull()).alias("rejected")
    result, digests = run_concurrently(
        warehouse.spark,
        partial(load_batch, warehouse, batch, unique_ids=True),
        partial(
            seen.write, _compute_range_digests(batch.rows, reject_count), arranged=True
        ),
    )
    seen.publish(digests)
    return result._replace(rejected_rows=result.rejected_rows + unchanged_reject_count)


def _compute_range_digests(hashed_rows: DataFrame, *aggregates: Column) -> DataFrame:
    return hashed_rows.groupBy("id_range").agg(
        bit_xor("row_hash").alias("digest"), *aggregates
    )


def _find_changed_ranges(log: DataFrame, seen: Snapshot) -> tuple[Batch | None, int]:
    """Return the rows of ranges with a new digest (or None) and the other ranges' reject count."""
    transaction_id = col("transaction_id").cast("long")
    hashed_rows = as_transactions(log).withColumns(
        {
            "id_range": shiftright(transaction_id, RANGE_BITS),
            "row_hash": xxhash64(transaction_id, "sold_at"),
        }
    )
    if not seen.folders:
        return materialize_batch(hashed_rows), 0

    is_changed = col("rejected").isNull()
    ranges, stats = checkpoint_with_stats(
        _compute_range_digests(hashed_rows)
        .join(seen.read(), ["id_range", "digest"], "left")
        .distinct(),
        changed=count_if(is_changed),
        lowest=F.min(when(is_changed, col("id_range"))),
        rejected=zeroifnull(F.sum("rejected")),
    )
    if not stats.changed:
        return None, stats.rejected
    changed_ranges = broadcast_if_small(
        ranges.where(is_changed).select("id_range"), stats.changed
    )
    candidates = hashed_rows.where(transaction_id >= stats.lowest << RANGE_BITS)
    return (
        materialize_batch(candidates.join(changed_ranges, "id_range", "left_semi")),
        stats.rejected,
    )
