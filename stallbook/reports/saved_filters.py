"""Evaluate a table of saved dashboard filters in a single pass over the sales.

Testing every sale against every filter would require a cross join. Instead, each filter is
indexed by its most selective predicate (vendors, else products, else days of the year), and
each sale is exploded into its three join keys and matched with an equi-join.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    current_date,
    datediff,
    dayofyear,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from stallbook.functions.clock import day_literal
from stallbook.functions.measures import (
    coalesce_zero,
    revenue,
    sums,
    total_transactions,
)
from stallbook.operators.joins import materialize_lookup
from stallbook.reports.kpis import KPI_MEASURES
from stallbook.reports.listings import date_span
from stallbook.reports.recent import RECENT_SALES, latest_sales
from stallbook.schemas import LONG
from stallbook.sources.catalogs import (
    CATALOGS,
    catalog_entries,
    filter_catalogued,
    explode_by_catalog,
)
from stallbook.storage.scratch import checkpoint

DAYS_IN_LEAP_YEAR = 366


def with_date_range(
    filters: DataFrame, default_start: date, default_end: date
) -> DataFrame:
    """Add each filter's resolved `range_start` and `range_end`.

    If both bounds are set, they may be in either order. Otherwise `single_day` is used if set.
    All other cases, including a single bound, fall back to `default_start` and `default_end`.
    """
    has_both_bounds = col("date_start").isNotNull() & col("date_end").isNotNull()

    def resolve_bound(bound_fn, default: date) -> Column:
        explicit_bound = when(has_both_bounds, bound_fn("date_start", "date_end"))
        return coalesce(explicit_bound, "single_day", day_literal(default))

    return filters.withColumns(
        {
            "range_start": resolve_bound(least, default_start),
            "range_end": resolve_bound(greatest, default_end),
        }
    )


def _days_of_year() -> Column:
    """Return the day-of-year keys for a date range: at most 366, regardless of its length."""
    start = col("range_start")
    end = col("range_end")
    range_days = array_distinct(
        transform(sequence(start, end), lambda day: dayofyear(day))
    )
    all_days = sequence(lit(1), lit(DAYS_IN_LEAP_YEAR))
    return when(datediff(end, start) < DAYS_IN_LEAP_YEAR, range_days).otherwise(
        all_days
    )


def _in_date_range() -> Column:
    return col("sale_date").between(col("range_start"), col("range_end"))


def count_sales_in_range(filters: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each filter's resolved date range and the number of sales in it.

    The default range spans all sales, or just today if there are none.
    """
    daily_counts = checkpoint(sales.groupBy("sale_date").count())
    min_date, max_date, today = (
        date_span(daily_counts).select("*", current_date()).first()
    )
    ranges = with_date_range(filters, min_date or today, max_date or today).select(
        "filter_id", "range_start", "range_end"
    )
    return (
        ranges.withColumn("key", explode(_days_of_year()))
        .join(daily_counts.withColumn("key", dayofyear("sale_date")), "key", "left")
        .groupBy(*ranges.columns)
        .agg(
            coalesce_zero(F.sum(when(_in_date_range(), col("count")))).alias(
                "total_transactions"
            )
        )
    )


def selected_catalog_entries(
    filters: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Resolve each filter's names to catalog entries. A shared name matches all of its ids."""
    vendor_names, product_names = (
        filters.select(
            "filter_id",
            lit(catalog).alias("catalog"),
            explode(array_distinct(f"{catalog}_names")).alias("name"),
        )
        for catalog in CATALOGS
    )
    return (
        vendor_names.union(product_names)
        .join(catalog_entries(vendors, products), ["catalog", "name"])
        .select("filter_id", "catalog", "entry_id", "name")
    )


def sales_per_selected_entry(
    filters: DataFrame, sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Add sales counts to `selected_catalog_entries`, ignoring each filter's other predicates."""
    counts = (
        explode_by_catalog(sales)
        .groupBy("catalog", "entry_id")
        .agg(total_transactions())
    )
    selected_entries = selected_catalog_entries(filters, vendors, products)
    return selected_entries.join(counts, ["catalog", "entry_id"], "left").select(
        *selected_entries.columns,
        coalesce_zero("total_transactions").alias("total_transactions"),
    )


def _lookup_key(kind: str, value: Column) -> Column:
    return struct(lit(kind).alias("kind"), value.cast(LONG).alias("key"))


def _index_selections(filters: DataFrame, selected_entries: DataFrame) -> DataFrame:
    """Return one row per filter and (`kind`, `key`), with columns for its residual predicates."""
    has_vendors, has_products = (
        coalesce_zero(array_size(f"{name}_names")) > 0 for name in CATALOGS
    )
    resolved_filters = with_date_range(filters, date.min, date.max).select(
        "filter_id",
        "range_start",
        "range_end",
        (has_vendors & has_products).alias("tests_product"),
        when(has_vendors, "vendor")
        .when(has_products, "product")
        .otherwise("day")
        .alias("kind"),
    )
    entry_keys = selected_entries.selectExpr(
        "filter_id", "catalog AS kind", "entry_id AS key"
    )
    date_only_filters = resolved_filters.where(col("kind") == "day")
    return resolved_filters.join(entry_keys, ["filter_id", "kind"]).unionByName(
        date_only_filters.withColumn("key", explode(_days_of_year()))
    )


def matches(
    filters: DataFrame, sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each row of `sales` once per matching filter, tagged with that `filter_id`."""
    selected_entries = materialize_lookup(
        selected_catalog_entries(filters, vendors, products).drop("name")
    )
    selected_products = selected_entries.where(col("catalog") == "product").selectExpr(
        "filter_id", "entry_id AS product_id", "true AS product_picked"
    )
    join_keys = array(
        _lookup_key("vendor", col("vendor_id")),
        _lookup_key("product", col("product_id")),
        _lookup_key("day", dayofyear("sale_date")),
    )
    return (
        sales.select("*", inline(join_keys))
        .join(
            materialize_lookup(_index_selections(filters, selected_entries)),
            ["kind", "key"],
        )
        .where(_in_date_range())
        .join(selected_products, ["filter_id", "product_id"], "left")
        .where(~col("tests_product") | col("product_picked"))
        .select("filter_id", *sales.columns)
    )


def kpis_per_filter(
    filters: DataFrame, sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the four KPIs for each filter; all are 0 if no sales match."""
    kpis = (
        matches(filters, sales, vendors, products)
        .groupBy("filter_id")
        .agg(*(measure() for measure in KPI_MEASURES.values()))
    )
    return filters.join(kpis, "filter_id", "left").select(
        "filter_id", *(coalesce_zero(name).alias(name) for name in KPI_MEASURES)
    )


def charts_per_filter(
    filters: DataFrame, sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate `total_transactions` and `revenue` by filter, `panel` and `item`.

    The panels are 'day', 'vendor', 'product', 'pair' and 'total'. Panels keyed by id include only
    catalogued ids. The 'total' panel is present even if no sales match the filter.
    """
    grouping_sets = [
        ["filter_id", "sale_date"],
        ["filter_id", "vendor_id", "product_id"],
    ]
    aggregates = checkpoint(
        matches(filters, sales, vendors, products)
        .groupingSets(
            grouping_sets, "filter_id", "sale_date", "vendor_id", "product_id"
        )
        .agg(total_transactions(), revenue())
    )
    daily = aggregates.where("sale_date IS NOT NULL")
    pairs = aggregates.where("sale_date IS NULL")
    zero_totals = filters.selectExpr(
        "filter_id", "0 AS total_transactions", "0 AS revenue"
    )

    def build_panel(name: str, df: DataFrame, *keys: Column | str) -> DataFrame:
        labels = (lit(name).alias("panel"), concat_ws("/", *keys).alias("item"))
        return df.groupBy("filter_id", *labels).agg(
            *sums("total_transactions", "revenue")
        )

    panels = [
        build_panel(
            "total",
            daily.unionByName(zero_totals, allowMissingColumns=True),
            lit("all"),
        ),
        build_panel("day", daily, "sale_date"),
        build_panel(
            "vendor", pairs.join(vendors, "vendor_id", "left_semi"), "vendor_id"
        ),
        build_panel(
            "product", pairs.join(products, "product_id", "left_semi"), "product_id"
        ),
        build_panel(
            "pair",
            filter_catalogued(pairs, vendors, products),
            "vendor_id",
            "product_id",
        ),
    ]
    return reduce(DataFrame.union, panels)


def recent_per_filter(
    filters: DataFrame,
    sales: DataFrame,
    vendors: DataFrame,
    products: DataFrame,
    load_order: str = "sale_id",
    size: int = RECENT_SALES,
) -> DataFrame:
    """Return the most recently loaded catalogued sales for each filter."""
    matched_sales = matches(filters, sales, vendors, products)
    return latest_sales(
        matched_sales,
        vendors,
        products,
        load_order=[load_order],
        size=size,
        by=["filter_id"],
    )
