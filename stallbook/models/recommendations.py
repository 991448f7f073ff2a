"""Product recommendations for vendors, using item-to-item collaborative filtering.

Scores come from a two-step random walk: from an item on the vendor's menu to a random seller of
that item, then to a random product of that seller. A product's score is its transition
probability summed over the menu, so a small vendor with a similar menu carries more weight than
a chain that sells everything.

Every product is a candidate. In this module, `item` is a product's zero-based popularity rank,
which also breaks ties between equal scores.
"""

from __future__ import annotations

from datetime import date
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook.functions.clock import day_literal
from stallbook.operators.cooccurrence import count_item_pairs
from stallbook.operators.joins import materialize_lookup
from stallbook.operators.ordering import assign_row_numbers
from stallbook.operators.selection import top_per_group
from stallbook.schemas import DOUBLE, LONG, schema_of
from stallbook.sources.catalogs import filter_catalogued
from stallbook.storage.scratch import checkpoint, checkpoint_with_stats

PAIR_KEYS = ["vendor_id", "product_id"]
SCORE_SCHEMA = schema_of(vendor_id=LONG, item=LONG, score=DOUBLE)
# Round scores so that ties do not depend on floating-point summation order.
SCORE_DIGITS = 9
BLOCK_ITEMS = 128
SHARD_MENUS = 20_000
MENU_BATCH_SIZE = 1024


def recommend_products(
    interactions: DataFrame, products: DataFrame, size: int = 5
) -> DataFrame:
    """Return the top `size` products that each vendor does not already sell.

    `interactions` must contain distinct, catalogued (vendor, product) pairs.
    """
    seller_counts = interactions.groupBy("product_id").agg(count("*").alias("sellers"))
    catalog = assign_row_numbers(
        products.select("product_id").join(seller_counts, "product_id", "left"),
        [desc_nulls_last("sellers"), "product_id"],
        "item",
        after=-1,
    )
    item_lookup = materialize_lookup(catalog.rows)
    # The catalog size bounds the length of each menu.
    by_vendor = interactions.join(item_lookup, "product_id").groupBy("vendor_id")
    menus, stats = checkpoint_with_stats(
        by_vendor.agg(collect_list("item").alias("items"))
    )
    transitions = (
        count_item_pairs(menus, weight=1 / F.size("items"))
        .selectExpr("stack(2, low, high, high, low) AS (item, other)", "baskets")
        .join(item_lookup, "item")
        .selectExpr("item", "other", "baskets / sellers AS share")
    )
    candidates = _get_top_items_per_block(
        menus, stats.size, transitions, catalog.size, size
    )
    ranked = top_per_group(
        candidates, ["vendor_id"], [desc("score"), "item"], size, "rank_no"
    )
    return ranked.join(item_lookup, "item").select(
        "vendor_id", "rank_no", "product_id", "score"
    )


def _explode_partitions(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast(LONG), lit(num_partitions - 1)))


def _get_top_items_per_block(
    menus: DataFrame, num_menus: int, transitions: DataFrame, width: int, size: int
) -> DataFrame:
    """Return each vendor's top `size` new items within each block of the catalog.

    Each (menu shard, item block) pair is cogrouped and scored by matrix multiplication. The overall
    top items are a subset of the per-block top items, so no other scores need to be shuffled.
    """
    num_shards = max(1, ceil(num_menus / SHARD_MENUS))
    num_blocks = max(1, ceil(width / BLOCK_ITEMS))

    # These are closures so that executors can run them without having this package installed.
    def select_top_items(
        batch: pa.RecordBatch, items: np.ndarray, matrix: np.ndarray
    ) -> pa.Table:
        row_indices = np.repeat(
            np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
        )
        on_menu = np.zeros((len(batch), width))
        on_menu[row_indices, batch["items"].flatten().to_numpy()] = 1
        scores = np.where(on_menu[:, items], -1, (on_menu @ matrix).round(SCORE_DIGITS))
        top_indices = np.argsort(-scores, kind="stable")[:, :size]
        menu_idx, rank_idx = np.nonzero(
            np.take_along_axis(scores, top_indices, axis=1) >= 0
        )
        item_idx = top_indices[menu_idx, rank_idx]
        return pa.table(
            [
                batch["vendor_id"].take(menu_idx),
                items[item_idx],
                scores[menu_idx, item_idx],
            ],
            SCORE_SCHEMA.names,
        )

    def score_cogroup(
        key: tuple[pa.Scalar, ...], shard: pa.Table, block: pa.Table
    ) -> pa.Table:
        items = np.arange(key[1].as_py(), width, num_blocks)
        matrix = np.zeros((width, len(items)))
        if block.num_rows:
            matrix[
                block["item"].to_numpy(), block["other"].to_numpy() // num_blocks
            ] = block["share"]
        results = [
            select_top_items(batch, items, matrix)
            for batch in shard.to_batches(MENU_BATCH_SIZE)
        ]
        return pa.concat_tables([to_arrow_schema(SCORE_SCHEMA).empty_table(), *results])

    shard_id = pmod(xxhash64("vendor_id"), lit(num_shards)).alias("shard")
    menu_shards = menus.select(
        shard_id, _explode_partitions(num_blocks).alias("block"), "vendor_id", "items"
    )
    block_id = (col("other") % num_blocks).alias("block")
    item_blocks = transitions.select(
        _explode_partitions(num_shards).alias("shard"),
        block_id,
        "item",
        "other",
        "share",
    )
    cogrouped = menu_shards.groupBy("shard", "block").cogroup(
        item_blocks.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(score_cogroup, SCORE_SCHEMA)


def evaluate_recommendations(
    sales: DataFrame,
    vendors: DataFrame,
    products: DataFrame,
    cutoff_date: date,
    size: int = 5,
) -> DataFrame:
    """Recommend products from sales before `cutoff_date` and flag those the vendor later sold."""
    is_before_cutoff = col("sale_date") < day_literal(cutoff_date)
    period_flags = sales.groupBy(*PAIR_KEYS).agg(
        F.max(is_before_cutoff).alias("early"), F.max(~is_before_cutoff).alias("later")
    )
    pairs = checkpoint(filter_catalogued(period_flags, vendors, products))
    recommendations = recommend_products(
        pairs.where("early").select(*PAIR_KEYS), products, size
    )
    sold_later = coalesce("later", lit(False)).alias("sold_later")
    holdout_pairs = pairs.where("NOT early")
    return recommendations.join(holdout_pairs, PAIR_KEYS, "left").select(
        *recommendations.columns, sold_later
    )
