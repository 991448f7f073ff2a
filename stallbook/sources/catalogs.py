"""Helpers for joining the vendor and product catalogs and mapping them to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from stallbook.schemas import MONEY

CATALOGS = ("vendor", "product")


def to_catalog_entries(df: DataFrame, catalog: str) -> DataFrame:
    """Normalize a catalog to `catalog`, `entry_id`, `name` and `price`, keeping other columns."""
    if "price" not in df.columns:
        df = df.withColumn("price", lit(None).cast(MONEY))
    renamed = df.withColumnsRenamed(
        {f"{catalog}_id": "entry_id", f"{catalog}_name": "name"}
    )
    return renamed.select(lit(catalog).alias("catalog"), "*")


def catalog_entries(vendors: DataFrame, products: DataFrame) -> DataFrame:
    """Union both catalogs in the common schema; `price` is null for vendors."""
    return to_catalog_entries(vendors, "vendor").unionByName(
        to_catalog_entries(products, "product")
    )


def explode_by_catalog(sales: DataFrame) -> DataFrame:
    """Explode each sale into a vendor row and a product row, with `catalog` and `entry_id`."""
    entries = (
        struct(lit(catalog).alias("catalog"), col(f"{catalog}_id").alias("entry_id"))
        for catalog in CATALOGS
    )
    return sales.select(inline(array(*entries)), "*")


def filter_catalogued(
    df: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Keep rows whose vendor and product both exist in their catalogs."""
    return df.join(products, "product_id", "left_semi").join(
        vendors, "vendor_id", "left_semi"
    )


def with_catalog_names(
    df: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Add vendor and product names, dropping rows that are missing either catalog entry."""
    product_names = products.select("product_id", "product_name")
    return df.join(product_names, "product_id").join(vendors, "vendor_id")
