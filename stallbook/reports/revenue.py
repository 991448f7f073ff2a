"""Revenue by day, vendor, product and vendor-product pair.

Sales are aggregated by id before names are joined. This avoids join skew by reducing a hot
vendor key to one row, and keeps entries that share a name separate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from stallbook.functions.measures import money_sum, revenue
from stallbook.operators.ordering import assign_row_numbers
from stallbook.reports.filters import NO_FILTER, SalesFilter
from stallbook.schemas import MONEY_TOTAL, TEXT
from stallbook.sources.catalogs import with_catalog_names
from stallbook.storage.scratch import checkpoint


def by_day(sales: DataFrame, sales_filter: SalesFilter = NO_FILTER) -> DataFrame:
    """Return revenue for each day with sales, oldest first; `period` is the date as a string."""
    daily = sales_filter.apply(sales).groupBy("sale_date").agg(revenue())
    return daily.select(col("sale_date").cast(TEXT).alias("period"), "*").orderBy(
        "sale_date"
    )


def _rank_by_revenue(
    sales: DataFrame, catalog_df: DataFrame, catalog: str
) -> DataFrame:
    id_col = f"{catalog}_id"
    name_col = f"{catalog}_name"
    totals = (
        sales.groupBy(id_col)
        .agg(revenue())
        .join(catalog_df, id_col)
        .select(id_col, name_col, "revenue")
    )
    return assign_row_numbers(
        totals, [desc_nulls_last("revenue"), id_col], "rank_no"
    ).rows


def by_vendor(
    sales: DataFrame, vendors: DataFrame, sales_filter: SalesFilter = NO_FILTER
) -> DataFrame:
    """Rank catalogued vendors with sales from 1, by descending revenue and then ascending id."""
    return _rank_by_revenue(sales_filter.apply(sales), vendors, "vendor")


def by_product(
    sales: DataFrame, products: DataFrame, sales_filter: SalesFilter = NO_FILTER
) -> DataFrame:
    """Rank catalogued products with sales from 1, by descending revenue and then ascending id."""
    return _rank_by_revenue(sales_filter.apply(sales), products, "product")


def pair_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by `vendor_id` and `product_id`."""
    return sales.groupBy("vendor_id", "product_id").agg(revenue())


def by_pair(
    sales: DataFrame,
    vendors: DataFrame,
    products: DataFrame,
    sales_filter: SalesFilter = NO_FILTER,
) -> DataFrame:
    """Return the heatmap data: revenue for each catalogued vendor-product pair with sales."""
    enriched = with_catalog_names(
        pair_totals(sales_filter.apply(sales)), vendors, products
    )
    return enriched.select(
        "vendor_id", "product_id", "vendor_name", "product_name", "revenue"
    )


def matrix(
    sales: DataFrame,
    vendors: DataFrame,
    products: DataFrame,
    sales_filter: SalesFilter = NO_FILTER,
    width: int = 5,
) -> DataFrame:
    """Pivot each vendor's revenue into columns for the top `width` products and `other_products`.

    Cells without sales are null. Use `matrix_legend` to map columns to products.
    """
    pairs = checkpoint(by_pair(sales, vendors, products, sales_filter))
    top_products = (
        pairs.groupBy("product_id", "product_name")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(desc_nulls_last("revenue"), "product_id")
        .select("product_id", "product_name")
        .take(width)
    )

    def sum_revenue_if(condition: Column) -> Column:
        return money_sum(when(condition, col("revenue")))

    product_id = col("product_id")
    pivot_columns = [
        sum_revenue_if(product_id == row.product_id).alias(
            f"top_{rank}", metadata=row.asDict()
        )
        for rank, row in enumerate(top_products, start=1)
    ]
    unused_ranks = range(len(top_products) + 1, width + 1)
    pivot_columns += [
        lit(None).cast(MONEY_TOTAL).alias(f"top_{rank}") for rank in unused_ranks
    ]
    other_revenue = sum_revenue_if(
        ~product_id.isin([row.product_id for row in top_products])
    )
    return pairs.groupBy("vendor_id", "vendor_name").agg(
        *pivot_columns, other_revenue.alias("other_products")
    )


def matrix_legend(df: DataFrame) -> dict[str, dict]:
    """Map each product column of a `matrix` result to its `product_id` and `product_name`."""
    return {
        field.name: field.metadata
        for field in df.schema
        if "product_id" in field.metadata
    }
