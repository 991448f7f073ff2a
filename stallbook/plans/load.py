"""Load the star schema.

The load is insert-only: renames, price changes, replays and corrections leave existing rows
unchanged. Each table is committed separately, dimensions before facts, so a load interrupted at
any point can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from stallbook.functions.clock import distinct_days
from stallbook.functions.measures import total_revenue
from stallbook.operators.ordering import NumberedRows, assign_row_numbers
from stallbook.plans.loaded_ids import sync_loaded_ids
from stallbook.plans.merge import (
    add_catalog_entries,
    last_surrogate_key,
    filter_new_transactions,
    find_match_candidates,
)
from stallbook.plans.rejects import quarantine
from stallbook.plans.steps import run_concurrently
from stallbook.plans.time_dimension import key_times
from stallbook.plans.warehouse import Warehouse, build_fact_metadata
from stallbook.schemas import DATED_SALE
from stallbook.sources.sales import as_transactions, first_deliveries, with_sale_time
from stallbook.storage.measuring import Stats
from stallbook.storage.scratch import checkpoint_with_stats
from stallbook.storage.table import Snapshot

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Counts of the rows rejected and inserted by a load."""

    rejected_rows: int
    new_times: int
    new_facts: int


class Batch(NamedTuple):
    """Parsed transactions with `stats`: row count (`size`), distinct `days` and `unusable` count."""

    rows: DataFrame
    stats: Stats


def load(
    warehouse: Warehouse,
    transactions: DataFrame,
    vendors: DataFrame | None = None,
    products: DataFrame | None = None,
    *,
    unique_ids: bool = False,
    on_written: Callable[[str], None] = lambda table_name: None,
) -> LoadResult:
    """Insert new catalog entries, timestamps and sales into the warehouse.

    Valid rows are deduplicated by id, keeping the first to arrive. Set `unique_ids` if the ids
    are already unique to avoid a shuffle. `on_written` is called after the dimensions are
    committed ('dim_time') and again after the facts are committed ('fact_sales').
    """
    batch = materialize_batch(transactions)
    catalog_steps = build_catalog_steps(warehouse, vendors, products)
    return load_batch(
        warehouse, batch, catalog_steps, unique_ids=unique_ids, on_written=on_written
    )


def materialize_batch(transactions: DataFrame) -> Batch:
    """Parse and checkpoint the source so that every table is loaded from the same rows."""
    is_invalid = col("sale_time").isNull()
    parsed_df = with_sale_time(as_transactions(transactions))
    parsed_df = parsed_df.withColumn("sold_at", when(is_invalid, col("sold_at")))
    return Batch(
        *checkpoint_with_stats(
            parsed_df, days=distinct_days(), unusable=count_if(is_invalid)
        )
    )


def build_catalog_steps(
    warehouse: Warehouse, vendors: DataFrame | None, products: DataFrame | None
) -> list[Callable[[], None]]:
    """Build one step per provided catalog to insert its new entries."""
    catalogs = ((warehouse.dim_vendor, vendors), (warehouse.dim_product, products))
    return [
        partial(add_catalog_entries, dim, df) for dim, df in catalogs if df is not None
    ]


def load_batch(
    warehouse: Warehouse,
    batch: Batch,
    catalogs: Sequence[Callable[[], None]] = (),
    *,
    unique_ids: bool = False,
    on_written: Callable[[str], None] = lambda table_name: None,
) -> LoadResult:
    """Load a materialized batch, running any steps from `build_catalog_steps` concurrently."""
    facts = warehouse.create().fact_sales.snapshot()
    loaded_ids = sync_loaded_ids(warehouse.loaded_ids, facts)
    sales = batch.rows.where("sale_time IS NOT NULL").drop("sold_at")
    num_rejected, time_keys, new_facts, *_ = run_concurrently(
        warehouse.spark,
        lambda: (
            quarantine(warehouse.rejects, batch.rows) if batch.stats.unusable else 0
        ),
        partial(
            key_times, warehouse.dim_time, sales, batch.stats.size, batch.stats.days
        ),
        partial(
            _build_new_facts, loaded_ids, sales, unique_ids, last_surrogate_key(facts)
        ),
        *catalogs,
    )

    # Fact files are written concurrently with the time dimension but stay invisible until published.
    write_steps = (
        lambda: facts.write(
            time_keys.joined_to(new_facts.rows),
            at_most=new_facts.size,
            arranged=time_keys.arranges,
        ),
        lambda: loaded_ids.write(new_facts.rows, arranged=True),
    )
    _, *pending_folders = run_concurrently(
        warehouse.spark, time_keys.store, *(write_steps if new_facts.size else ())
    )
    on_written("dim_time")

    if new_facts.size:
        metadata = build_fact_metadata(
            facts, new_facts.size, new_facts.stats.revenue, new_facts.stats.highest_id
        )
        for snapshot, folders in zip((facts, loaded_ids), pending_folders):
            snapshot.publish(folders, notes=metadata)
    on_written("fact_sales")

    log.info(
        "loaded %d sales and %d instants; rejected %d rows",
        new_facts.size,
        time_keys.added,
        num_rejected,
    )
    return LoadResult(num_rejected, time_keys.added, new_facts.size)


def _build_new_facts(
    loaded_ids: Snapshot, sales: DataFrame, unique_ids: bool, after: int
) -> NumberedRows:
    """Assign the next `sale_id` surrogate keys to sales that have not been loaded yet."""
    if unique_ids:
        new_sales_df = filter_new_transactions(loaded_ids, sales)
    else:
        # The anti join reuses the deduplication shuffle.
        deduplicated_df = first_deliveries(sales)
        new_sales_df = deduplicated_df.join(
            find_match_candidates(loaded_ids, sales), "transaction_id", "left_anti"
        )
    return assign_row_numbers(
        new_sales_df.select(*DATED_SALE.names),
        ["transaction_id"],
        "sale_id",
        after=after,
        revenue=total_revenue(),
        highest_id=F.max("transaction_id"),
    )
