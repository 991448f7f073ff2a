"""A sorted index of loaded transaction ids, used to distinguish replays from new sales.

Facts are partitioned by day and a replay may have any date, so a lookup in the fact table would
open every file. Each load adds only a few narrow files with tight id ranges to this index.

Each id is stored with its fact's sale date. A correction that moves a fact adds another entry.
"""

from __future__ import annotations

from pyspark.sql.functions import col

from stallbook.plans.merge import last_surrogate_key, row_count
from stallbook.storage.table import Snapshot, Table


def sync_loaded_ids(loaded_ids: Table, facts: Snapshot) -> Snapshot:
    """Backfill `loaded_ids` with any missing ids from `facts` and return its latest snapshot.

    The index falls behind when a load stops right after committing facts, or a correction inserts some.
    """
    snapshot = loaded_ids.snapshot()
    if row_count(snapshot) >= row_count(facts):
        return snapshot
    missing_df = facts.read()
    if row_count(snapshot):
        missing_df = missing_df.where(col("sale_id") > last_surrogate_key(snapshot))
    snapshot.commit(
        missing_df.repartitionByRange("transaction_id"),
        notes=facts.notes,
        arranged=True,
    )
    return loaded_ids.snapshot()
