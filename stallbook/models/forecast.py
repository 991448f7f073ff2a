"""Daily demand forecasting per product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
)

from stallbook.functions.clock import day_literal
from stallbook.functions.literals import array_literal
from stallbook.functions.measures import coalesce_zero, safe_divide
from stallbook.storage.scratch import checkpoint

WEEKLY_DECAY = 0.5


def forecast_demand(
    sales: DataFrame, products: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual sales counts per product for `horizon_days` from `start_date`.

    The forecast is the average market-wide traffic for the weekday times the product's market
    share. Pooling weekday seasonality keeps it stable for low-volume products. Both terms are
    fitted only on sales before `start_date`, with weights that halve for each week of age.
    """
    day_offset = datediff("sale_date", day_literal(start_date)).alias("ahead")
    counts = checkpoint(sales.groupBy("product_id", day_offset).count())

    weeks_back = floor((-col("ahead") - 1) / 7)
    weighted_count = F.sum(col("count") * F.pow(lit(WEEKLY_DECAY), weeks_back)).alias(
        "weighted"
    )
    history = counts.where(col("ahead") < 0)
    weekday_stats = (
        history.groupBy(pmod("ahead", 7))
        .agg(weighted_count, F.max(weeks_back))
        .collect()
    )

    weekday_traffic = [0.0] * 7
    for weekday, weighted_sales, oldest_week in weekday_stats:
        total_weight = (1 - WEEKLY_DECAY ** (oldest_week + 1)) / (1 - WEEKLY_DECAY)
        weekday_traffic[weekday] = weighted_sales / total_weight
    market_total = sum(sorted(row.weighted for row in weekday_stats))
    market_share = coalesce_zero(safe_divide(col("weighted"), lit(market_total)))

    return (
        products.join(
            history.groupBy("product_id").agg(weighted_count), "product_id", "left"
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(
            counts.where(col("ahead").between(0, horizon_days - 1)),
            ["product_id", "ahead"],
            "left",
        )
        .select(
            "product_id",
            date_add(day_literal(start_date), col("ahead")).alias("sale_date"),
            coalesce_zero("count").alias("actual_sales"),
            (
                market_share
                * array_literal(weekday_traffic, "double")[pmod("ahead", 7)]
            ).alias("forecast_sales"),
        )
    )
