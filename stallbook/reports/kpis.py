"""The dashboard's four headline KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stallbook.functions import measures
from stallbook.functions.money import count_text, dollars_text, mean_to_the_cent
from stallbook.reports.filters import NO_FILTER, SalesFilter

KPI_MEASURES = {
    "total_revenue": measures.total_revenue,
    "total_transactions": measures.total_transactions,
    "average_ticket": measures.average_ticket,
    "active_vendors": measures.active_vendors,
}


def figure(
    name: str, sales: DataFrame, sales_filter: SalesFilter = NO_FILTER
) -> DataFrame:
    """Compute one KPI from `KPI_MEASURES` as a single row, with value 0 if no sales match."""
    return sales_filter.apply(sales).agg(KPI_MEASURES[name]())


def panel(sales: DataFrame, sales_filter: SalesFilter = NO_FILTER) -> DataFrame:
    """Compute all four KPIs in a single scan, as numeric values and display text."""
    kpis = sales_filter.apply(sales).agg(
        *(measure() for measure in KPI_MEASURES.values()),
        count("amount").alias("priced_sales"),
    )
    return with_display_text(kpis)


def with_display_text(kpis: DataFrame) -> DataFrame:
    """Return the KPIs with display text. Requires `priced_sales` to round the average ticket."""
    average_ticket = mean_to_the_cent(col("total_revenue"), col("priced_sales"))
    return kpis.select(
        *KPI_MEASURES,
        dollars_text(col("total_revenue")).alias("revenue_text"),
        count_text(col("total_transactions")).alias("transactions_text"),
        dollars_text(measures.coalesce_zero(average_ticket)).alias("ticket_text"),
        count_text(col("active_vendors")).alias("vendors_text"),
    )
