"""The time dimension: one row per distinct timestamp, so about as large as the fact table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    to_date,
    trunc,
    when,
)

from stallbook.functions.clock import calendar_fields
from stallbook.functions.literals import day_in, time_in
from stallbook.operators.joins import BYTES_PER_VALUE, fits_broadcast, prefilter_by_keys
from stallbook.operators.ordering import assign_row_numbers
from stallbook.plans.merge import last_surrogate_key, row_count
from stallbook.schemas import TEXT
from stallbook.storage.scratch import checkpoint_with_stats
from stallbook.storage.table import Table

# A timestamp is a hot key if both its sale count and its share of the batch exceed these thresholds.
HOT_KEY_MIN_SALES = 10_000
HOT_KEY_MIN_SHARE = 1 / 10_000


class TimeKeys(NamedTuple):
    """The `time_id` lookup for a batch's distinct timestamps.

    `size` counts the timestamps, `added` counts the new ones, and `hot` lists the hot keys.
    New surrogate keys are valid only after `store` has been called to commit them.
    """

    rows: DataFrame
    size: int
    added: int
    hot: list[str]
    store: Callable[[], None]

    @property
    def arranges(self) -> bool:
        """Whether `joined_to` has to shuffle the sales, which leaves them clustered by day."""
        size_in_bytes = self.size * len(self.rows.columns) * BYTES_PER_VALUE
        return not fits_broadcast(self.rows.sparkSession, size_in_bytes)

    def joined_to(self, sales: DataFrame) -> DataFrame:
        """Add `time_id` to the batch's `sales`.

        A lookup too large to broadcast is unioned with the sales and range-partitioned by time.
        A join would spread each day across all tasks and require a second shuffle before the write.

        A stuck till clock can skew a large share of sales onto one timestamp. These hot keys use a
        broadcast join, bounded in size by `HOT_KEY_MIN_SHARE`, to avoid overloading a single task.
        """
        if not self.arranges:
            return sales.join(broadcast(self.rows), "sale_time")
        is_hot_key = time_in("sale_time", self.hot)
        skewed_sales = sales.where(is_hot_key).join(
            broadcast(self.rows.where(is_hot_key)), "sale_time"
        )
        is_sale = col("sale_date").isNotNull()
        other_sales = (
            sales.unionByName(self.rows, allowMissingColumns=True)
            .where(~is_hot_key)
            .repartitionByRange("sale_time")
            .withColumn(
                "time_id", F.max("time_id").over(Window.partitionBy("sale_time"))
            )
            .where(is_sale)
        )
        return (
            other_sales.unionByName(skewed_sales.hint("rebalance", "sale_date"))
            if self.hot
            else other_sales
        )


def add_times(
    dim_time: Table, sales: DataFrame, size: int, days: Collection[str]
) -> TimeKeys:
    """Assign surrogate keys with `key_times` and commit them immediately."""
    time_keys = key_times(dim_time, sales, size, days)
    time_keys.store()
    return time_keys


def key_times(
    dim_time: Table, sales: DataFrame, size: int, days: Collection[str]
) -> TimeKeys:
    """Assign sequential surrogate keys to the new timestamps in `sales`, in time order.

    `sales` must have at most `size` rows, all within `days`. Only those days of the table are read.
    """
    snapshot = dim_time.create().snapshot()
    stored_times = snapshot.read(f"{day[:7]}-01" for day in days).where(
        day_in("sale_date", days)
    )
    existing_keys = prefilter_by_keys(
        stored_times.select("sale_time", "time_id"),
        sales.select("sale_time"),
        size,
        row_count(snapshot),
    )
    is_hot_key = col("count") > max(HOT_KEY_MIN_SALES, int(size * HOT_KEY_MIN_SHARE))
    timestamps, stats = checkpoint_with_stats(
        sales.groupBy("sale_time").count().join(existing_keys, "sale_time", "left"),
        unseen=count_if(col("time_id").isNull()),
        hot=collect_list(when(is_hot_key, col("sale_time").cast(TEXT))),
    )
    keys = timestamps.where("time_id IS NOT NULL").drop("count")
    if not stats.unseen:
        return TimeKeys(keys, stats.size, 0, stats.hot, store=lambda: None)

    new_timestamps = timestamps.where("time_id IS NULL").select("sale_time")
    new_keys = assign_row_numbers(
        new_timestamps, ["sale_time"], "time_id", after=last_surrogate_key(snapshot)
    )
    metadata = {"rows": row_count(snapshot) + new_keys.size}
    commit = partial(
        snapshot.commit,
        with_calendar_columns(new_keys.rows),
        notes=metadata,
        arranged=True,
    )
    keys = (
        new_keys.rows
        if new_keys.size == stats.size
        else keys.unionByName(new_keys.rows)
    )
    return TimeKeys(keys, stats.size, new_keys.size, stats.hot, commit)


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the time dimension's calendar columns, derived from `sale_time`."""
    sale_time = col("sale_time")
    sale_date = to_date(sale_time)
    return df.withColumns(
        {
            **calendar_fields(sale_time),
            "sale_date": sale_date,
            "sale_month": trunc(sale_date, "month"),
        }
    )
