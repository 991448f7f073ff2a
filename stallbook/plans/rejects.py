"""Quarantine for transactions with an invalid timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallbook.functions.clock import time_defect
from stallbook.operators.joins import materialize_lookup
from stallbook.plans.merge import insert_new_transactions
from stallbook.schemas import DELIVERY, FEED, REJECTS
from stallbook.storage.table import Table


def quarantine(rejects: Table, parsed_rows: DataFrame) -> int:
    """Store rows with a null `sale_time`, with raw values and a reason, and return their count.

    Duplicates are counted once, and rows stored by an earlier run are not inserted again.
    """
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in DELIVERY
        if f.name not in parsed_rows.columns
    }
    invalid_rows = parsed_rows.where("sale_time IS NULL").withColumns(
        {**missing_columns, "reason": time_defect(col("sold_at"))}
    )
    return insert_new_transactions(
        rejects, invalid_rows.select(*REJECTS.names).distinct(), FEED.names
    )


def with_recovered_flag(rejected_rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Add a `recovered` flag, true if the transaction also has a valid record in `sales`."""
    rejected_ids = materialize_lookup(rejected_rows.select("transaction_id").distinct())
    recovered_ids = (
        sales.select("transaction_id")
        .distinct()
        .join(rejected_ids, "transaction_id", "left_semi")
    )
    recovered_flags = materialize_lookup(
        recovered_ids.withColumn("recovered", lit(True))
    )
    return rejected_rows.join(recovered_flags, "transaction_id", "left").fillna(
        {"recovered": False}
    )
