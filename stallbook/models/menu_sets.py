"""Apriori-style frequent itemset mining over the products a vendor sells on the same day.

Spark's FP-growth cannot limit itemsets to three items, and a chain that sells sixty products
every day makes all 2^60 of their subsets frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from stallbook.functions.literals import filter_array_by_ids
from stallbook.functions.measures import safe_divide
from stallbook.operators.cooccurrence import count_item_pairs
from stallbook.operators.joins import materialize_lookup
from stallbook.storage.scratch import checkpoint, checkpoint_with_stats


def _drop_infrequent_products(menus: DataFrame, is_frequent: Column) -> DataFrame:
    """Prune infrequent products, which cannot be part of a frequent itemset.

    The catalog size bounds the number of rows collected to the driver.
    """
    by_item = menus.select(explode("items").alias("item")).groupBy("item")
    frequent_items = (
        by_item.agg(count("*").alias("baskets")).where(is_frequent).collect()
    )
    return menus.select(
        filter_array_by_ids("items", (row.item for row in frequent_items)).alias(
            "items"
        )
    )


def _count_triples(menus: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Count triples as pairs of items that each form a frequent pair with a lower-id anchor."""
    items_by_anchor = frequent_pairs.groupBy(col("low").alias("anchor")).agg(
        collect_list("high").alias("partners")
    )
    return count_item_pairs(
        menus.where(size("items") > 2)
        .select(explode("items").alias("anchor"), "items", "count")
        .join(materialize_lookup(items_by_anchor.where(size("partners") > 1)), "anchor")
        .select("anchor", array_intersect("partners", "items").alias("items"), "count"),
        weight=col("count"),
    )


def find_frequent_itemsets(
    sales: DataFrame, products: DataFrame, inverse_min_support: int = 1000
) -> DataFrame:
    """Return product pairs and triples with support of at least 1 / `inverse_min_support`.

    An itemset must also appear in at least two menus. A menu is the set of catalogued products
    that one vendor sold on one day. The catalog size bounds the length of each menu and of each
    product's `partners` array.
    """
    menus, stats = checkpoint_with_stats(
        sales.dropna(subset=["vendor_id"])
        .join(products, "product_id", "left_semi")
        .groupBy("vendor_id", "sale_date")
        .agg(collect_set("product_id").alias("items"))
        .select("items")
    )
    num_menus = stats.size
    is_frequent = (col("baskets") >= 2) & (
        col("baskets") * inverse_min_support >= num_menus
    )
    # Vendors sell the same few products every day, so deduplicate menus and weight them by count.
    menus = _drop_infrequent_products(menus, is_frequent).where(size("items") > 1)
    menus = checkpoint(menus.groupBy(sort_array("items").alias("items")).count())
    pairs = checkpoint(count_item_pairs(menus, weight=col("count")).where(is_frequent))
    triples = _count_triples(menus, pairs).where(is_frequent)

    def format_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
        return itemsets.select(
            concat_ws(",", *item_cols).alias("product_ids"),
            lit(len(item_cols)).alias("set_size"),
            col("baskets").alias("menus"),
            safe_divide(col("baskets"), lit(num_menus)).alias("support"),
        )

    return format_itemsets(pairs, "low", "high").union(
        format_itemsets(triples, "anchor", "low", "high")
    )
