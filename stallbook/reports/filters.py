"""Sales filters shared by all reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from stallbook.functions.clock import day_literal
from stallbook.functions.literals import id_in
from stallbook.schemas import SALE
from stallbook.sources.sales import valid_sales


@dataclass(frozen=True)
class SalesFilter:
    """A filter on an inclusive date range and optional vendor and product ids.

    A missing bound is open-ended and reversed bounds are swapped. An empty id list applies no
    filter, so unlike a list of every catalogued id it keeps null and unknown ids.
    """

    date_start: date | None = None
    date_end: date | None = None
    vendor_ids: Collection[int] = ()
    product_ids: Collection[int] = ()

    def span(self) -> tuple[date, date]:
        """Return the inclusive start and end dates."""
        bounds = (self.date_start or date.min, self.date_end or date.max)
        return min(bounds), max(bounds)

    def covers(self, day: str) -> bool:
        """Return whether `day` (YYYY-MM-DD) is within the date range."""
        start, end = self.span()
        return start <= date.fromisoformat(day) <= end

    def apply(self, sales: DataFrame) -> DataFrame:
        """Filter `sales`. On the fact table, the date predicate enables partition pruning."""
        predicates = self._id_tests()
        if self.date_start or self.date_end:
            predicates.append(col("sale_date").between(*map(day_literal, self.span())))
        return reduce(DataFrame.where, predicates, sales)

    def on_log(self) -> Column:
        """Return the equivalent predicate for raw transactions.

        It needs no timestamp parsing, so it is pushed down to Parquet scans. ISO strings sort
        chronologically, and every timestamp in a day sorts before that date suffixed with T24.
        """
        start, end = self.span()
        return reduce(
            and_, self._id_tests(), col("sold_at").between(f"{start}", f"{end}T24")
        )

    def _id_tests(self) -> list[Column]:
        ids_by_column = {"vendor_id": self.vendor_ids, "product_id": self.product_ids}
        return [id_in(column, ids) for column, ids in ids_by_column.items() if ids]


NO_FILTER = SalesFilter()


def sales_by_selection(
    transactions: DataFrame, filters: Mapping[str, SalesFilter]
) -> DataFrame:
    """Scan a raw log once and return a row per valid sale and matching filter (`selection`)."""
    predicates = {name: sales_filter.on_log() for name, sales_filter in filters.items()}
    matched_names = array(
        *(when(predicate, name) for name, predicate in predicates.items())
    )
    matched_rows = transactions.where(reduce(or_, predicates.values())).withColumn(
        "names", matched_names
    )
    labelled = valid_sales(matched_rows).select(
        explode("names").alias("selection"), *SALE.names
    )
    return labelled.where("selection IS NOT NULL")


def filter_by_names(
    catalog: DataFrame, column: str, names: Collection[str]
) -> DataFrame:
    """Return every entry whose `column` is in `names`, or the whole catalog if `names` is empty."""
    return catalog.where(col(column).isin(list(names))) if names else catalog
