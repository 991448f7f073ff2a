"""Deterministic sampling of sales and sample-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stallbook.functions import draws
from stallbook.functions.measures import coalesce_zero
from stallbook.schemas import MONEY_TOTAL

SAMPLE_RATE_DENOMINATOR = 10


def draw_sample(
    sales: DataFrame, rate_denominator: int = SAMPLE_RATE_DENOMINATOR, seed: int = 0
) -> DataFrame:
    """Sample sales with probability `1 / rate_denominator`. Can be applied incrementally."""
    return sales.where(draws.one_in(rate_denominator, "transaction_id", seed))


def estimate_daily_revenue(
    sample: DataFrame,
    dates_df: DataFrame,
    rate_denominator: int = SAMPLE_RATE_DENOMINATOR,
) -> DataFrame:
    """Extrapolate revenue from `sample` for each date in `dates_df`; unsampled dates get 0."""
    estimates = sample.groupBy("sale_date").agg(
        count("*").alias("sales"),
        (F.sum("amount") * rate_denominator).alias("estimate"),
    )
    distinct_dates = dates_df.select("sale_date").distinct()
    return distinct_dates.join(estimates, "sale_date", "left").select(
        "sale_date",
        coalesce_zero("sales").alias("sampled_sales"),
        coalesce_zero("estimate").cast(MONEY_TOTAL).alias("estimated_revenue"),
    )
