"""The ELT cycle: one extract followed by one load.

The two steps consume the same source independently. The load uses neither the staging files nor
the high-water mark, so it also picks up late-arriving ids that the extract skips.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.extract import IncrementalExtractor, ExtractRun
from stallbook.plans.load import LoadResult, load
from stallbook.plans.refresh import Log, refresh
from stallbook.plans.steps import RETRY_DELAY, retry_once
from stallbook.plans.warehouse import Warehouse
from stallbook.schemas import INT, LONG, MONEY_TOTAL, schema_of
from stallbook.storage.journal import Journal

CYCLE_LOG_SCHEMA = schema_of(
    cycle_no=INT,
    batch_no=INT,
    from_id=LONG,
    to_id=LONG,
    extracted_rows=LONG,
    rejected_rows=LONG,
    vendor_rows=LONG,
    product_rows=LONG,
    time_rows=LONG,
    fact_rows=LONG,
    total_revenue=MONEY_TOTAL,
)


class EltCycle:
    """Stateless ELT runner that stores `staging`, `state` and `warehouse` under `root`."""

    def __init__(
        self, spark: SparkSession, root: str, retry_delay: timedelta = RETRY_DELAY
    ):
        self.extract = IncrementalExtractor(
            spark, f"{root}/staging", f"{root}/state/extract"
        )
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.retry_delay = retry_delay
        self._cycles = Journal(spark, f"{root}/state/cycles")

    def run(
        self,
        transactions: DataFrame,
        vendors: DataFrame,
        products: DataFrame,
        batch_no: int | None = None,
        *,
        delivery: str | None = None,
    ) -> dict:
        """Extract and load a batch, retrying a failed step once. Log and return the cycle summary.

        If `delivery` is given and matches the last logged cycle, return that entry without rerunning.
        """
        last_entry = self._cycles.entry(self._cycles.last_number()) if delivery else {}
        if delivery and last_entry.get("delivery") == delivery:
            return last_entry
        return self._logged(
            partial(self.extract.run, transactions, batch_no),
            partial(load, self.warehouse, transactions, vendors, products),
            delivery,
        )

    def poll(self, sales_log: Log, vendors: DataFrame, products: DataFrame) -> dict:
        """Run a cycle on a full sales log without copying rows loaded by earlier cycles."""
        transactions = (
            sales_log if isinstance(sales_log, DataFrame) else sales_log.read()
        )
        return self._logged(
            partial(self.extract.run, transactions, unique_ids=True),
            partial(refresh, self.warehouse, sales_log, vendors, products),
        )

    def _logged(
        self,
        extract_step: Callable[[], ExtractRun],
        load_step: Callable[[], LoadResult],
        delivery: str | None = None,
    ) -> dict:
        extract_run = retry_once(extract_step, self.retry_delay)
        load_result = retry_once(load_step, self.retry_delay)
        star = self.warehouse.star()
        row_counts = star.sizes()
        entry = {
            "cycle_no": self._cycles.last_number() + 1,
            "batch_no": extract_run.batch_no,
            "delivery": delivery,
            "from_id": extract_run.from_id,
            "to_id": extract_run.to_id,
            "extracted_rows": extract_run.row_count,
            "rejected_rows": load_result.rejected_rows,
            "vendor_rows": row_counts["dim_vendor"],
            "product_rows": row_counts["dim_product"],
            "time_rows": row_counts["dim_time"],
            "fact_rows": row_counts["fact_sales"],
            "total_revenue": star.revenue(),
        }
        self._cycles.add(entry["cycle_no"], entry)
        return entry

    def log(self) -> DataFrame:
        """Return one row per completed cycle, including the resulting star schema row counts."""
        return self._cycles.read(CYCLE_LOG_SCHEMA)
