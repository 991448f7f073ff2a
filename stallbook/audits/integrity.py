"""Primary and foreign key checks for the star schema, since Parquet cannot enforce constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from stallbook.functions.measures import coalesce_zero
from stallbook.plans.merge import last_surrogate_key
from stallbook.plans.warehouse import StarSnapshot

UNIQUE_COLUMNS = {
    "dim_vendor": ("vendor_id",),
    "dim_product": ("product_id",),
    "dim_time": ("time_id", "sale_time"),
    "fact_sales": ("sale_id", "transaction_id"),
}
SURROGATE_KEYS = {"dim_time": "time_id", "fact_sales": "sale_id"}
# Fact table columns that reference each dimension.
FOREIGN_KEYS = {
    "dim_vendor": ("vendor_id",),
    "dim_product": ("product_id",),
    "dim_time": ("time_id", "sale_time"),
}


def count_key_violations(star: StarSnapshot) -> DataFrame:
    """Count `violations` per `check_name` for each table in the star schema.

    Loads intentionally accept sales with an unknown vendor or product. Any other violation
    indicates that the stored files are corrupt.
    """
    results = []
    for table_name, df in star.tables().items():
        expected_count = star.sizes()[table_name]
        checks = {"rows_miscounted": F.abs(count("*") - expected_count)}
        for column in UNIQUE_COLUMNS[table_name]:
            checks[f"{column}_repeated"] = count("*") - count_distinct(column)
        if key := SURROGATE_KEYS.get(table_name):
            in_allocated_range = col(key).between(
                1, last_surrogate_key(star.snapshots[table_name])
            )
            checks[f"{key}_out_of_sequence"] = count_if(~in_allocated_range)
        results.append(_count_violations(table_name, df, checks))

    for dimension, keys in FOREIGN_KEYS.items():
        key_counts = (
            star.fact_sales.groupBy(*keys).count().dropna(how="all", subset=keys)
        )
        orphan_keys = key_counts.join(star.tables()[dimension], list(keys), "left_anti")
        results.append(
            _count_violations(
                "fact_sales", orphan_keys, {f"{keys[0]}_unknown": F.sum("count")}
            )
        )
    return reduce(DataFrame.union, results)


def _count_violations(
    table_name: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    totals = df.agg(
        lit(table_name).alias("table_name"),
        *(coalesce_zero(violations).alias(name) for name, violations in checks.items()),
    )
    return totals.unpivot("table_name", None, "check_name", "violations")
