"""Read-only sales dashboard reports over a loaded warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from stallbook.functions.literals import create_single_row_df
from stallbook.functions.measures import active_vendors, subtotals, aggregate_subtotals
from stallbook.operators.joins import materialize_lookup
from stallbook.plans.steps import run_concurrently
from stallbook.plans.warehouse import Warehouse
from stallbook.reports import kpis, listings, revenue, saved_filters
from stallbook.reports.filters import NO_FILTER, SalesFilter, filter_by_names
from stallbook.reports.recent import RECENT_SALES, latest_sales
from stallbook.schemas import LONG, TEXT
from stallbook.storage.scratch import checkpoint

NEWEST_FACTS = 1_000_000


class Dashboard:
    """All dashboard reports for one filter, computed from a single star schema snapshot.

    Vendor and product names narrow the filter further, and each matches every id with that name.
    By default all catalog entries are selected, which excludes sales with an unknown vendor or
    product. Set `catalogued_only=False` to include them.
    """

    REPORTS = (
        "page",
        "figures",
        "revenue_by_day",
        "revenue_by_vendor",
        "revenue_by_product",
        "revenue_by_pair",
        "revenue_matrix",
        "recent_sales",
        "row_counts",
        "date_bounds",
        "options",
    )

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        selection: SalesFilter = NO_FILTER,
        *,
        vendor_names: Collection[str] = (),
        product_names: Collection[str] = (),
        catalogued_only: bool = True,
    ):
        self.spark = spark
        self.star = Warehouse(spark, warehouse).star()
        self.selection = selection
        self._names = {"vendor": vendor_names, "product": product_names}
        self._catalogued_only = catalogued_only
        self._catalogs = {
            "vendor": self.star.dim_vendor,
            "product": self.star.dim_product,
        }

    @classmethod
    def of_saved(
        cls, spark: SparkSession, warehouse: str, saved_filter: Mapping
    ) -> Dashboard:
        """Build a dashboard from a saved filter, using the same rules as the page's sidebar.

        Uses the date range if both bounds are set, otherwise `single_day` if set, otherwise all
        dates. A range with only one bound is ignored. A null or empty name list applies no filter.
        """
        bounds = (saved_filter.get("date_start"), saved_filter.get("date_end"))
        date_filter = SalesFilter(
            *(bounds if all(bounds) else [saved_filter.get("single_day")] * 2)
        )
        name_filters = {
            key: saved_filter.get(key) or ()
            for key in ("vendor_names", "product_names")
        }
        return cls(spark, warehouse, date_filter, **name_filters, catalogued_only=False)

    @cached_property
    def _picked(self) -> DataFrame:
        """Facts matching the filter and names. Date partitions are pruned before file listing."""
        facts = self.star.snapshots["fact_sales"]
        sales = self.selection.apply(
            facts.read(filter(self.selection.covers, facts.partitions))
        )
        for catalog, names in self._names.items():
            if names:
                join_key = f"{catalog}_id"
                ids = filter_by_names(
                    self._catalogs[catalog], f"{catalog}_name", names
                ).select(join_key)
                sales = sales.join(materialize_lookup(ids), join_key, "left_semi")
        return sales

    def _listed(self, df: DataFrame, *catalogs: str) -> DataFrame:
        for catalog in catalogs:
            df = df.join(self._catalogs[catalog], f"{catalog}_id", "left_semi")
        return df

    def _ticked(self, df: DataFrame, *catalogs: str) -> DataFrame:
        return self._listed(df, *catalogs) if self._catalogued_only else df

    @cached_property
    def _cells(self) -> DataFrame:
        """Subtotals by vendor and day, and by vendor and product (with a null `sale_date`).

        This single scan serves the KPIs and all charts. The vendor catalog grows with sales
        volume, so it is joined after aggregation.
        """
        grouping_sets = [["vendor_id", "sale_date"], ["vendor_id", "product_id"]]
        sales = self._ticked(self._picked, "product")
        aggregated = sales.groupingSets(
            grouping_sets, "vendor_id", "sale_date", "product_id"
        ).agg(*subtotals())
        return checkpoint(self._ticked(aggregated, "vendor"))

    @property
    def _vendor_days(self) -> DataFrame:
        return self._cells.where("sale_date IS NOT NULL")

    @property
    def _pairs(self) -> DataFrame:
        return self._cells.where("sale_date IS NULL")

    def figures(self) -> DataFrame:
        """Return the four KPIs as numbers and as display text."""
        priced_sales = F.sum("priced_sales").alias("priced_sales")
        totals = self._pairs.agg(*aggregate_subtotals(), active_vendors(), priced_sales)
        return kpis.with_display_text(totals)

    def revenue_by_day(self) -> DataFrame:
        """Return daily revenue in ascending date order."""
        return revenue.by_day(self._vendor_days)

    def revenue_by_vendor(self) -> DataFrame:
        """Return vendors with sales, ranked by revenue."""
        return revenue.by_vendor(self._pairs, self.star.dim_vendor)

    def revenue_by_product(self) -> DataFrame:
        """Return products with sales, ranked by revenue."""
        return revenue.by_product(self._pairs, self.star.dim_product)

    def revenue_by_pair(self) -> DataFrame:
        """Return the heatmap's revenue for each vendor-product pair with sales."""
        return revenue.by_pair(self._pairs, self.star.dim_vendor, self.star.dim_product)

    def revenue_matrix(self) -> DataFrame:
        """Return the heatmap as a pivot table of vendors by top products."""
        return revenue.matrix(self._pairs, self.star.dim_vendor, self.star.dim_product)

    def recent_sales(self) -> DataFrame:
        """Return the last 20 sales loaded, reading older facts only if too few recent ones match."""
        catalogs = (self.star.dim_vendor, self.star.dim_product)
        cutoff_id = self.star.sizes()["fact_sales"] - NEWEST_FACTS
        if cutoff_id > 0:
            latest = latest_sales(
                self._picked.where(col("sale_id") > cutoff_id), *catalogs
            )
            if latest.count() == RECENT_SALES:
                return latest
        return latest_sales(self._picked, *catalogs)

    def row_counts(self) -> DataFrame:
        """Return the labelled row count of each star schema table, ignoring filters."""
        count_columns = (
            lit(count).cast(LONG).alias(name)
            for name, count in self.star.sizes().items()
        )
        return listings.table_row_counts(
            create_single_row_df(self.spark, *count_columns)
        )

    def date_bounds(self) -> DataFrame:
        """Return the date picker's bounds, reading only the first and last month partitions."""
        dim_time = self.star.snapshots["dim_time"]
        return listings.date_span(
            dim_time.read(dim_time.partitions[:1] + dim_time.partitions[-1:])
        )

    def options(self) -> DataFrame:
        """Return the vendor and product filter options, sorted by name."""
        return listings.picker_options(self.star.dim_vendor, self.star.dim_product)

    def page(self) -> DataFrame:
        """Return all dashboard metrics as rows of `panel`, `item` and `value`.

        The panels are 'kpi', the revenue charts ('day', 'vendor', 'product' and 'pair'), 'recent'
        and 'rows'. Only 'rows' ignores the filters.
        """
        kpi_totals, recent = run_concurrently(
            self.spark, self.figures, self.recent_sales
        )
        kpi_rows = kpi_totals.unpivot([], list(kpis.KPI_MEASURES), "figure", "value")
        panels = [
            _to_panel_items("kpi", kpi_rows, ["figure"], "value"),
            _build_chart("day", self._vendor_days, "sale_date"),
            self._catalog_chart("vendor", "vendor"),
            self._catalog_chart("product", "product"),
            self._catalog_chart("pair", "vendor", "product"),
            _to_panel_items("recent", recent, ["transaction_id"], "amount"),
            _to_panel_items("rows", self.row_counts(), ["table_name"], "row_count"),
        ]
        return reduce(DataFrame.union, panels)

    def _catalog_chart(self, panel: str, *catalogs: str) -> DataFrame:
        pairs = (
            self._pairs
            if self._catalogued_only
            else self._listed(self._pairs, *catalogs)
        )
        return _build_chart(panel, pairs, *(f"{catalog}_id" for catalog in catalogs))


def build_saved_dashboards(warehouse: Warehouse, filters: DataFrame) -> DataFrame:
    """Compute the totals and revenue charts for every saved filter in a single scan.

    Partitions outside the filters' overall date range are pruned before file listing.
    """
    star = warehouse.star()
    bounds = (F.min("range_start").cast(TEXT), F.max("range_end").cast(TEXT))
    start, end = (
        saved_filters.with_date_range(filters, date.min, date.max).agg(*bounds).first()
    )
    facts = star.snapshots["fact_sales"]
    sales = facts.read(day for day in facts.partitions if start and start <= day <= end)
    return saved_filters.charts_per_filter(
        filters, sales, star.dim_vendor, star.dim_product
    )


def _build_chart(panel: str, df: DataFrame, *keys: str) -> DataFrame:
    totals = df.groupBy(*keys).agg(F.sum("amount").alias("revenue"))
    return _to_panel_items(panel, totals, keys, "revenue")


def _to_panel_items(
    panel: str, df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    return df.select(
        lit(panel).alias("panel"),
        concat_ws("/", *keys).alias("item"),
        col(value_column).cast("double").alias("value"),
    )
