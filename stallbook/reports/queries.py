"""Entry points that run the dashboard reports on a directory of input tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.queries import create_loaded_warehouse
from stallbook.reports import kpis, listings, revenue, saved_filters
from stallbook.reports.analyst_sql import run_sql
from stallbook.reports.dashboard import Dashboard, build_saved_dashboards
from stallbook.reports.filters import SalesFilter, sales_by_selection
from stallbook.reports.recent import latest_sales
from stallbook.sources.dataset import Dataset
from stallbook.sources.sales import first_deliveries, valid_sales

_WINTER = SalesFilter(date(2023, 12, 11), date(2024, 2, 29))
WINTER_SELECTIONS = {
    "dates": _WINTER,
    "vendors": replace(_WINTER, vendor_ids=(2, 7, 7, 8)),
    "both": replace(_WINTER, vendor_ids=(2, 7, 7, 8), product_ids=range(1, 25)),
}

PRODUCT_HOURS_SQL = """
WITH hourly AS (
    SELECT product_id, vendor_id, hour(sale_time) AS hour, count(*) AS sales, sum(amount) AS taken
    FROM fact_sales
    WHERE sale_date BETWEEN ? AND ?
    GROUP BY ALL
)
SELECT product_id, product_name, hour,
       sum(sales) AS total_transactions,
       sum(taken) AS revenue,
       sum(taken) FILTER (WHERE vendor_name = ?) AS named_revenue
FROM hourly JOIN dim_product USING (product_id) JOIN dim_vendor USING (vendor_id)
GROUP BY product_id, product_name, hour
"""
PRODUCT_HOURS_VALUES = (date(2023, 11, 27), date(2024, 3, 17), "Murrowick's Wagon")


def kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, transactions, average ticket and active vendors, with display text."""
    return kpis.panel(Dataset(spark, data_dir).sales)


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all sale amounts, including refunds."""
    return kpis.figure("total_revenue", Dataset(spark, data_dir).sales)


def kpi_total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of sales, including those with a null amount."""
    return kpis.figure("total_transactions", Dataset(spark, data_dir).sales)


def kpi_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sale amount, ignoring nulls."""
    return kpis.figure("average_ticket", Dataset(spark, data_dir).sales)


def kpi_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of vendors with sales."""
    return kpis.figure("active_vendors", Dataset(spark, data_dir).sales)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each day with sales, oldest first."""
    return revenue.by_day(Dataset(spark, data_dir).sales)


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogued vendors with sales, ranked by revenue."""
    data = Dataset(spark, data_dir)
    return revenue.by_vendor(data.sales, data.vendors)


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogued products with sales, ranked by revenue."""
    data = Dataset(spark, data_dir)
    return revenue.by_product(data.sales, data.products)


def revenue_by_vendor_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap data: revenue for each vendor-product pair with sales."""
    data = Dataset(spark, data_dir)
    return revenue.by_pair(data.sales, data.vendors, data.products)


def revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's revenue from the top five products and from all others combined."""
    data = Dataset(spark, data_dir)
    return revenue.matrix(data.sales, data.vendors, data.products)


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 sales most recently loaded from the feed, with vendor and product names."""
    data = Dataset(spark, data_dir)
    facts = first_deliveries(valid_sales(data.feed).drop("received_at"))
    load_order = ("batch_no", "transaction_id")
    return latest_sales(facts, data.vendors, data.products, load_order=load_order)


def recent_sales_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently loaded sales, formatted for display."""
    return listings.format_for_display(recent_sales(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star schema table's label and expected row count for the log and catalogs."""
    data = Dataset(spark, data_dir)
    return listings.expected_row_counts(data.sales, data.vendors, data.products)


def row_counts_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star schema table's label and row count, formatted for display."""
    return listings.format_for_display(row_counts(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sale dates, used as the date picker's bounds."""
    return listings.date_span(Dataset(spark, data_dir).sales)


def catalog_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vendors and products as picker options, numbered in name order."""
    data = Dataset(spark, data_dir)
    return listings.picker_options(data.vendors, data.products)


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales matching three cumulative winter filters: dates, vendors, then products."""
    return sales_by_selection(Dataset(spark, data_dir).transactions, WINTER_SELECTIONS)


def filter_default_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's resolved date range and the number of sales in it."""
    data = Dataset(spark, data_dir)
    return saved_filters.count_sales_in_range(data.saved_filters, data.sales)


def filter_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names in each saved filter to ids and count the sales for each id."""
    data = Dataset(spark, data_dir)
    return saved_filters.sales_per_selected_entry(
        data.saved_filters, data.sales, data.vendors, data.products
    )


def kpi_by_saved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs for each saved filter."""
    data = Dataset(spark, data_dir)
    return saved_filters.kpis_per_filter(
        data.saved_filters, data.sales, data.vendors, data.products
    )


def recent_sales_by_saved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 matching sales with the highest transaction ids for each saved filter."""
    data = Dataset(spark, data_dir)
    return saved_filters.recent_per_filter(
        data.saved_filters,
        data.sales,
        data.vendors,
        data.products,
        load_order="transaction_id",
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per catalogued sale, with calendar fields and catalog names."""
    data = Dataset(spark, data_dir)
    return listings.denormalize_sales(data.sales, data.vendors, data.products)


def sql_parameterized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run parameterized SQL for sales per product and hour, breaking out one vendor's revenue."""
    warehouse = create_loaded_warehouse(Dataset(spark, data_dir))
    return run_sql(warehouse, PRODUCT_HOURS_SQL, PRODUCT_HOURS_VALUES)


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse and return all KPI and chart values of the default dashboard view."""
    return Dashboard(
        spark, create_loaded_warehouse(Dataset(spark, data_dir)).location
    ).page()


def dashboard_by_saved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse and return the totals and four revenue charts per saved filter."""
    data = Dataset(spark, data_dir)
    return build_saved_dashboards(create_loaded_warehouse(data), data.saved_filters)
