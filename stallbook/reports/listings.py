"""Row-level sales views and the data that populates the dashboard's filter controls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    try_element_at,
    when,
)

from stallbook.functions.clock import calendar_fields
from stallbook.operators.ordering import assign_row_numbers
from stallbook.reports.filters import NO_FILTER, SalesFilter
from stallbook.reports.revenue import matrix_legend
from stallbook.sources.catalogs import catalog_entries, with_catalog_names

# Dashboard display labels for columns and star schema tables.
COLUMN_LABELS = {
    "transaction_id": "Receipt #",
    "sale_time": "When",
    "vendor_name": "Vendor",
    "product_name": "Item",
    "quantity": "Qty",
    "amount": "Line total ($)",
    "revenue": "Revenue",
    "area": "Area",
    "row_count": "Rows",
}
TABLE_LABELS = {
    "dim_vendor": "Registered vendors",
    "dim_product": "Menu items in catalog",
    "dim_time": "Distinct clock times in history",
    "fact_sales": "Individual sale lines",
}
# Key and ordering columns that are hidden from users.
HIDDEN_COLUMNS = ("row_no", "rank_no", "vendor_id", "product_id", "table_name")


def format_for_display(report: DataFrame) -> DataFrame:
    """Drop hidden columns from `report` and rename the rest to their display labels."""
    product_labels = {
        column: f"{entry['product_name'] or ''} #{entry['product_id']}"
        for column, entry in matrix_legend(report).items()
    }
    return report.drop(*HIDDEN_COLUMNS).withColumnsRenamed(
        {**COLUMN_LABELS, **product_labels}
    )


def denormalize_sales(
    sales: DataFrame,
    vendors: DataFrame,
    products: DataFrame,
    sales_filter: SalesFilter = NO_FILTER,
) -> DataFrame:
    """Return one row per catalogued sale, with calendar fields and vendor and product names."""
    calendar_columns = calendar_fields(col("sale_time"))
    return with_catalog_names(sales_filter.apply(sales), vendors, products).select(
        "transaction_id",
        "sale_time",
        *(column.alias(name) for name, column in calendar_columns.items()),
        "vendor_id",
        "vendor_name",
        "product_id",
        "product_name",
        "quantity",
        "amount",
    )


def table_row_counts(*count_dfs: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames with a count column per table into one labelled row per table.

    `area` falls back to the table name if the table has no label.
    """
    unpivoted_dfs = (
        df.unpivot([], None, "table_name", "row_count") for df in count_dfs
    )
    labels = create_map(*(lit(text) for pair in TABLE_LABELS.items() for text in pair))
    table_name = col("table_name")
    area = coalesce(try_element_at(labels, table_name), table_name).alias("area")
    return reduce(DataFrame.union, unpivoted_dfs).select(table_name, area, "row_count")


def expected_row_counts(
    sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the expected row count of each star schema table after loading these inputs."""
    row_count = count("*")
    return table_row_counts(
        vendors.agg(row_count.alias("dim_vendor")),
        products.agg(row_count.alias("dim_product")),
        sales.agg(
            count_distinct("sale_time").alias("dim_time"), row_count.alias("fact_sales")
        ),
    )


def date_span(df: DataFrame) -> DataFrame:
    """Return the min and max `sale_date` as one row; both are null if there are no dates."""
    return df.agg(F.min("sale_date").alias("dmin"), F.max("sale_date").alias("dmax"))


def picker_options(vendors: DataFrame, products: DataFrame) -> DataFrame:
    """Return both catalogs, each numbered from 1 by name in code point order with nulls first."""
    entries = catalog_entries(vendors, products).select("catalog", "entry_id", "name")
    is_product = col("catalog") == "product"
    # Sort both catalogs once. Products sort first, so subtract their count from vendor row numbers.
    numbered = assign_row_numbers(
        entries,
        ["catalog", "name", "entry_id"],
        "row_no",
        products=count_if(is_product),
    )
    offset = when(is_product, 0).otherwise(numbered.stats.products)
    return numbered.rows.withColumn("row_no", col("row_no") - offset)
