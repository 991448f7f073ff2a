"""Streaming reports that are updated incrementally from the sales stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stallbook.functions.clock import distinct_days
from stallbook.functions.literals import day_in
from stallbook.functions.measures import average_ticket, sums, total_revenue
from stallbook.operators.joins import materialize_lookup
from stallbook.operators.selection import top_per_group
from stallbook.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIME,
    schema_of,
)
from stallbook.session import changed_settings, is_local
from stallbook.sources.sales import valid_sales
from stallbook.storage.scratch import checkpoint_with_stats
from stallbook.storage.table import Snapshot, Table, partition_of
from stallbook.streaming.sinks import (
    TRIGGER_EVERY_MINUTE,
    Trigger,
    update_partial_aggregates,
    start_foreach_batch,
)

SESSION_GAP = "INTERVAL 60 MINUTES"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DAILY_KPIS_SCHEMA = schema_of(
    sale_date=DATE,
    total_revenue=MONEY_TOTAL,
    total_transactions=LONG,
    average_ticket=DOUBLE,
    active_vendors=LONG,
)
VENDOR_DAILY_REVENUE_SCHEMA = schema_of(
    vendor_id=LONG, sale_date=DATE, revenue=MONEY_TOTAL
)
LEADERBOARD_SCHEMA = schema_of(
    sale_date=DATE, rank_no=INT, vendor_id=LONG, vendor_name=TEXT, revenue=MONEY_TOTAL
)
HALF_HOUR_TOTALS_SCHEMA = schema_of(
    slot_start=TIME,
    product_id=LONG,
    sale_date=DATE,
    total_transactions=LONG,
    units=LONG,
    revenue=MONEY_TOTAL,
)
SESSIONS_SCHEMA = schema_of(
    vendor_id=LONG,
    session_start=TIME,
    session_end=TIME,
    total_transactions=LONG,
    revenue=MONEY_TOTAL,
    sale_date=DATE,
)


class LiveReport(ABC):
    """Base class for reports that store their tables and checkpoint under one location."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def _table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        return Table(
            self.spark, f"{self.location}/{name}", schema, partition_by
        ).create()

    def start(
        self, transactions: DataFrame, trigger: Trigger = TRIGGER_EVERY_MINUTE
    ) -> StreamingQuery:
        """Start the streaming query over `transactions`, or resume it from its checkpoint."""
        stream = self.prepare(valid_sales(transactions))
        checkpoint = f"{self.location}/checkpoint"
        return start_foreach_batch(
            stream, self.add, checkpoint, trigger, self.output_mode
        )

    @abstractmethod
    def prepare(self, sales: DataFrame) -> DataFrame:
        """Transform the sales stream into the input rows for `add`."""

    @abstractmethod
    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the report as of the last completed micro-batch."""


class DailyKpis(LiveReport):
    """Daily revenue, transaction count, average ticket and active vendor count.

    The state store holds one key per day and vendor, for an exact distinct count, and one row
    of totals per day. The cost of a micro-batch depends on its size, not on the history.

    Each of the `state_partitions` writes files for every micro-batch, and their number is fixed
    at the first start. It defaults to the core count in local mode, and to the session's shuffle
    partitions on a cluster.
    """

    output_mode = "update"
    _starting = Lock()

    def __init__(
        self, spark: SparkSession, location: str, state_partitions: int | None = None
    ):
        super().__init__(spark, location)
        self.figures = self._table("figures", DAILY_KPIS_SCHEMA)
        cores = spark.sparkContext.defaultParallelism if is_local(spark) else None
        self.state_partitions = (
            state_partitions or cores or spark.conf.get(SHUFFLE_PARTITIONS)
        )

    def start(
        self, transactions: DataFrame, trigger: Trigger = TRIGGER_EVERY_MINUTE
    ) -> StreamingQuery:
        # A query copies the session config on startup. Without the lock, a concurrent start
        # could mistake this temporary override for the original value and restore it.
        overrides = {SHUFFLE_PARTITIONS: str(self.state_partitions)}
        with self._starting, changed_settings(self.spark, overrides):
            return super().start(transactions, trigger)

    def prepare(self, sales: DataFrame) -> DataFrame:
        distinct_vendor_days = (
            sales.select("sale_date", "vendor_id").dropna().dropDuplicates()
        )
        return (
            sales.select("sale_date", "amount")
            .unionByName(distinct_vendor_days, allowMissingColumns=True)
            .groupBy("sale_date")
            .agg(
                total_revenue(),
                count_if(col("vendor_id").isNull()).alias("total_transactions"),
                average_ticket(),
                count("vendor_id").alias("active_vendors"),
            )
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.figures.snapshot()
        updated_df, stats = checkpoint_with_stats(batch_df, days=distinct_days())
        unchanged_df = snapshot.read().where(~day_in("sale_date", stats.days))
        snapshot.commit(
            unchanged_df.unionByName(updated_df), replacing=snapshot.folders
        )

    def read(self) -> DataFrame:
        return self.figures.read()


class Leaderboard(LiveReport):
    """The top vendors by daily revenue, limited to vendors in the catalog.

    A refund can drop a vendor out of the top ranks, so every vendor's daily total is stored. A
    micro-batch ranks only the vendors it updates against the current leaders. A day is fully
    re-ranked only if a leader's revenue has decreased or the catalog returned by `vendors` has
    changed since the day was last ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        vendors: Callable[[], DataFrame],
        size: int = 10,
    ):
        super().__init__(spark, location)
        self.totals = self._table("totals", VENDOR_DAILY_REVENUE_SCHEMA, "sale_date")
        self.board = self._table("board", LEADERBOARD_SCHEMA)
        self.vendors = vendors
        self.size = size

    def prepare(self, sales: DataFrame) -> DataFrame:
        return sales.selectExpr("vendor_id", "sale_date", "amount AS revenue").dropna()

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        update_partial_aggregates(
            self.totals, batch_df, batch_id, self._per_vendor_and_day
        )
        self._rank_changed_days()

    @staticmethod
    def _per_vendor_and_day(revenue_df: DataFrame) -> DataFrame:
        return revenue_df.groupBy("vendor_id", "sale_date").agg(*sums("revenue"))

    def _rank_changed_days(self) -> None:
        board = self.board.snapshot()
        totals = self.totals.snapshot()
        new_folders = (
            totals.folders
            - self.totals.snapshot(board.notes.get("totals_version", 1)).folders
        )
        days = set(map(partition_of, new_folders))
        if not days:
            return
        vendors = self.vendors()
        (catalog_hash,) = vendors.agg(bit_xor(xxhash64("vendor_id"))).first()
        ranked_days = set(
            board.notes.get("days", ())
            if board.notes.get("catalog") == catalog_hash
            else ()
        )

        candidates, rerank_days = self._contenders(
            board, totals, new_folders & totals.folders_of(ranked_days)
        )
        all_vendor_totals = self._per_vendor_and_day(
            totals.read((days - ranked_days) | rerank_days)
        )
        vendor_totals = candidates.unionByName(all_vendor_totals).join(
            vendors, "vendor_id"
        )
        order_by = [desc("revenue"), "vendor_id"]
        leaders = top_per_group(
            vendor_totals, ["sale_date"], order_by, self.size, "rank_no"
        )
        board.commit(
            board.read().where(~day_in("sale_date", days)).unionByName(leaders),
            replacing=board.folders,
            notes={
                "totals_version": totals.version,
                "catalog": catalog_hash,
                "days": [*ranked_days | days],
            },
        )

    @staticmethod
    def _contenders(
        board: Snapshot, totals: Snapshot, new_folders: Collection[str]
    ) -> tuple[DataFrame, set[str]]:
        """Return daily totals for the current leaders and the vendors in `new_folders`.

        Days on which a leader's revenue decreased are excluded and returned separately.
        """
        updated_df = totals.read_folders(new_folders)
        days = set(map(partition_of, new_folders))
        if not days:
            return updated_df, days
        join_keys = ["vendor_id", "sale_date"]
        leaders = board.read().where(day_in("sale_date", days))
        candidates = leaders.unionByName(
            updated_df.select(*join_keys), allowMissingColumns=True
        )
        previous_totals = materialize_lookup(
            candidates.groupBy(*join_keys).agg(F.max("revenue").alias("before"))
        )
        current_totals, stats = checkpoint_with_stats(
            totals.read(days)
            .join(previous_totals, join_keys)
            .groupBy(*join_keys, "before")
            .agg(*sums("revenue")),
            upset=distinct_days(when(col("revenue") < col("before"), col("sale_date"))),
        )
        return current_totals.where(~day_in("sale_date", stats.upset)).drop(
            "before"
        ), set(stats.upset)

    def read(self) -> DataFrame:
        return self.board.read()


class ProductDemand(LiveReport):
    """Sales per product in 60-minute windows that slide every 30 minutes.

    Totals are stored per 30-minute tumbling window, and each sliding window is the sum of two.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.half_hours = self._table(
            "half_hours", HALF_HOUR_TOTALS_SCHEMA, "sale_date"
        )

    def prepare(self, sales: DataFrame) -> DataFrame:
        return sales.dropna(subset=["product_id"]).select(
            window("sale_time", "30 minutes")["start"].alias("slot_start"),
            "product_id",
            "sale_date",
            lit(1).alias("total_transactions"),
            col("quantity").alias("units"),
            col("amount").alias("revenue"),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        update_partial_aggregates(
            self.half_hours, batch_df, batch_id, self._per_half_hour
        )

    @staticmethod
    def _per_half_hour(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("slot_start", "product_id", "sale_date")
        return grouped.agg(*sums("total_transactions", "units", "revenue"))

    def read(self) -> DataFrame:
        window_start = window("slot_start", "60 minutes", "30 minutes")["start"]
        windowed_df = self.half_hours.read().withColumn("window_start", window_start)
        return windowed_df.groupBy("window_start", "product_id").agg(
            *sums("total_transactions", "units", "revenue")
        )


class TradingSessions(LiveReport):
    """Trading sessions per vendor, split by inactivity gaps of more than 60 minutes.

    Sales within one clock hour always share a session, so only each hour's first sale time, last
    sale time and totals are stored. Sessionizing on read lets arbitrarily late data extend a
    session or merge two, and bounds a vendor's row count by elapsed time instead of sales volume.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.hours = self._table("hours", SESSIONS_SCHEMA, "sale_date")

    def prepare(self, sales: DataFrame) -> DataFrame:
        return sales.dropna(subset=["vendor_id"]).selectExpr(
            "vendor_id",
            "sale_date",
            "sale_time AS session_start",
            "sale_time AS session_end",
            "1 AS total_transactions",
            "amount AS revenue",
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        update_partial_aggregates(self.hours, batch_df, batch_id, self._per_hour)

    @staticmethod
    def _joined(intervals: DataFrame, *keys: Column | str) -> DataFrame:
        return intervals.groupBy("vendor_id", *keys).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums("total_transactions", "revenue"),
        )

    def _per_hour(self, intervals: DataFrame) -> DataFrame:
        hour = F.hour("session_start").alias("hour")
        return self._joined(intervals, "sale_date", hour).drop("hour")

    def read(self) -> DataFrame:
        start = col("session_start")
        vendor_window = Window.partitionBy("vendor_id").orderBy(start)
        previous_end = F.max("session_end").over(
            vendor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = (
            self.hours.read()
            .withColumn("after_pause", start > previous_end + expr(SESSION_GAP))
            .withColumn("session", count_if("after_pause").over(vendor_window))
        )
        return self._joined(intervals, "session").drop("session")
