"""Unit price models: price elasticity and imputation of missing amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    floor,
    greatest,
    lit,
    log,
    max_by,
    regr_slope,
    struct,
    when,
)

from stallbook.functions.clock import day_literal
from stallbook.functions.measures import coalesce_zero, safe_divide
from stallbook.functions.money import to_cents, unit_cents
from stallbook.operators.joins import materialize_lookup
from stallbook.storage.scratch import checkpoint

DECAY_WEEKS = 8


def estimate_elasticities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per product as the least-squares slope of log quantity on log unit price.

    Refunds are excluded, as are unit prices below half or above twice the list price, which are
    data entry errors rather than promotions. A product needs at least two distinct prices.
    """
    unit_price = col("unit_cents")
    list_price = to_cents(col("price"))
    slope = regr_slope(log("quantity"), log(unit_price))
    return (
        sales.where((col("quantity") > 0) & (col("amount") > 0))
        .join(products.where(col("price") > 0), "product_id")
        .withColumn("unit_cents", unit_cents(col("amount"), col("quantity")))
        .where((unit_price * 2 >= list_price) & (unit_price <= list_price * 2))
        .groupBy("product_id")
        .agg(
            count("*").alias("observations"),
            count_distinct(unit_price).alias("price_points"),
            F.round(slope, 6).alias("elasticity"),
        )
        .where(col("price_points") >= 2)
    )


def impute_amounts(sales: DataFrame, cutoff_date: date) -> DataFrame:
    """Impute amounts that are null ('missing') or dated on or after `cutoff_date` ('held_out').

    The estimate is the quantity times the weighted mode of the product's unit price before
    `cutoff_date`, with weights that halve for each week of age. The mode is robust to discounts
    and data entry errors but adapts quickly to price changes. Unknown products fall back to the
    mean unit price, and sales without a quantity fall back to the mean amount.
    """
    amount = col("amount")
    quantity = col("quantity")
    days_back = datediff(day_literal(cutoff_date), "sale_date")
    is_training_row = amount.isNotNull() & (days_back > 0)
    weight = F.pow(lit(2), greatest(DECAY_WEEKS - floor(days_back / 7), lit(0)))

    price_points = (
        sales.where(is_training_row)
        .groupBy(
            "product_id", F.round(safe_divide(amount, quantity), 2).alias("unit_price")
        )
        .agg(
            F.sum(weight).alias("votes"),
            count("*").alias("sales"),
            F.sum(amount).alias("taken"),
        )
    )
    ranking_key = when(col("unit_price").isNotNull(), struct("votes", "unit_price"))
    product_stats = checkpoint(
        price_points.groupBy("product_id").agg(
            max_by("unit_price", ranking_key).alias("going_price"),
            F.sum("sales").alias("sales"),
            F.sum("taken").alias("taken"),
        )
    )
    mean_price = safe_divide(
        F.sum(col("going_price").cast("decimal(38,2)")), count("going_price")
    )
    fallback_price, fallback_amount = product_stats.agg(
        mean_price, safe_divide(F.sum("taken"), F.sum("sales"))
    ).first()

    estimate = coalesce(
        quantity * col("going_price"),
        safe_divide(col("taken"), col("sales")),
        quantity * lit(fallback_price),
        lit(fallback_amount),
    )
    return (
        sales.where(~is_training_row)
        .join(materialize_lookup(product_stats), "product_id", "left")
        .select(
            "transaction_id",
            when(amount.isNull(), "missing").otherwise("held_out").alias("kind"),
            amount,
            coalesce_zero(estimate).alias("estimated_amount"),
        )
    )
