"""Test generic operators on multi-partition data against plain Python reference results."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id
from pyspark.sql.types import ArrayType

from stallbook.operators import cooccurrence, neighbours, ordering
from stallbook.operators.components import connected_components
from stallbook.operators.joins import (
    build_id_range_filter,
    fits_broadcast,
    materialize_lookup,
    prefilter_by_keys,
)
from stallbook.operators.quantiles import cumulative_counts, quantile
from stallbook.operators.selection import first_per_key, top_n_rows
from stallbook.schemas import LONG, schema_of
from stallbook.session import changed_settings
from tests.support import (
    NO_BROADCASTS,
    create_df,
    reference_components,
    collect_in_order,
    get_physical_plan,
    rows,
    values,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

READINGS_SCHEMA = schema_of(id=LONG, group=LONG, value=LONG)


@pytest.fixture
def readings():
    """Return skewed rows: about half share one group key, and another group has a null key."""
    rng = random.Random(2)
    ids = sorted(rng.sample(range(-(10**12), 10**12), 300))
    return [
        (row_id, rng.choice([7, 7, 7, 1, 2, None]), rng.randrange(-5, 20))
        for row_id in ids
    ]


def make_shuffled_df(spark, schema, records):
    return create_df(spark, schema, random.Random(3).sample(records, len(records)))


def test_row_numbers_are_ordered_and_contiguous_from_offset(spark, readings):
    result = ordering.assign_row_numbers(
        make_shuffled_df(spark, READINGS_SCHEMA, readings),
        ["id"],
        "number",
        after=40,
        total=F.sum("value"),
    )
    assert rows(result.rows) == [
        (*row, row_number) for row_number, row in enumerate(readings, start=41)
    ]
    assert result.size == len(readings)
    assert result.stats.total == sum(value for *_, value in readings)


def test_row_numbering_balances_partitions(spark):
    skewed_df = spark.range(7000).selectExpr(
        "if(id < 10, id * 1000000000000, id) AS id"
    )
    numbered_df = ordering.assign_row_numbers(skewed_df, ["id"], "number").rows
    assert (
        max(values(numbered_df.groupBy(spark_partition_id()).count(), "count")) < 2000
    )


def test_running_totals_span_partitions_and_reset_per_group(spark, readings):
    result_df = ordering.with_running_aggregates(
        make_shuffled_df(spark, READINGS_SCHEMA, readings),
        ["id"],
        ["value"],
        by=["group"],
    )
    expected = []
    for row_id, group, value in readings:
        group_rows = [(i, v) for i, g, v in readings if g == group]
        preceding_values = [v for i, v in group_rows if i < row_id]
        preceding_sum = sum(preceding_values) if preceding_values else None
        expected.append(
            (row_id, group, value, preceding_sum, sum(v for _, v in group_rows))
        )
    assert rows(result_df) == expected


@pytest.mark.parametrize(
    "hot_rows", [1000, 100, 1], ids=["none hot", "one hot", "all hot"]
)
def test_with_previous_finds_preceding_row_across_blocks(
    spark, readings, monkeypatch, hot_rows
):
    monkeypatch.setattr(neighbours, "HOT_GROUP_ROWS", hot_rows)
    monkeypatch.setattr(neighbours, "ROWS_PER_PROBE", 1)
    monkeypatch.setattr(neighbours, "BLOCK_BITS", 3)
    result_df = neighbours.with_previous(
        make_shuffled_df(spark, READINGS_SCHEMA, readings), ["group"], ["id"]
    )
    expected, last_id_by_group = [], {}
    for row_id, group, _ in readings:
        expected.append((row_id, last_id_by_group.get(group)))
        last_id_by_group[group] = row_id
    assert rows(result_df, "id", "previous.id") == expected


@pytest.mark.parametrize("share", [Fraction(1, 4), Fraction(99, 100)])
def test_quantiles_are_exact(spark, readings, share):
    counts_df = cumulative_counts(
        create_df(spark, READINGS_SCHEMA, readings), "group", "value"
    )
    for group, actual in rows(counts_df.groupBy("group").agg(quantile("value", share))):
        sorted_values = sorted(value for _, key, value in readings if key == group)
        assert actual == sorted_values[math.ceil(share * len(sorted_values)) - 1]


def test_first_per_key_partially_deduplicates_before_shuffle(spark, readings):
    deduplicated_df = first_per_key(
        make_shuffled_df(spark, READINGS_SCHEMA, readings), "group", ["id"]
    )
    assert rows(deduplicated_df) == sorted(
        {row[1]: row for row in reversed(readings)}.values()
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_top_n_rows_are_ranked_and_sorted(spark, readings):
    top_df = top_n_rows(
        create_df(spark, READINGS_SCHEMA, readings), ["value", "id"], 5, "place"
    )
    expected = sorted(((value, row_id) for row_id, _, value in readings), reverse=True)[
        :5
    ]
    assert collect_in_order(top_df, "value", "id") == expected
    assert collect_in_order(top_df, "place") == [(1,), (2,), (3,), (4,), (5,)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(500)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    edges += [(rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)]
    labels = dict(
        rows(connected_components(create_df(spark, schema_of(a=LONG, b=LONG), edges)))
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
    assert components == set(reference_components(edges).values())


def test_pair_counts_are_correct_when_matrix_is_split(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "MAX_MATRIX_ITEMS", 8)
    rng = random.Random(5)
    items = [-(2**62), 2**62, *range(20)]
    baskets = [
        (rng.randrange(3), rng.sample(items, rng.randrange(12))) for _ in range(200)
    ]
    counts_df = cooccurrence.count_item_pairs(
        create_df(spark, schema_of(anchor=LONG, items=ArrayType(LONG)), baskets)
    )
    expected = Counter(
        (anchor, *pair)
        for anchor, basket in baskets
        for pair in combinations(sorted(basket), 2)
    )
    assert rows(counts_df) == sorted((*key, count) for key, count in expected.items())


def test_id_range_filter_matches_all_batch_ids_and_prunes_gaps_between_outliers(spark):
    ids = [
        -(2**63),
        -1,
        0,
        5,
        2**63 - 1,
        *range(9_000_000, 9_000_100),
        *(3**n for n in range(39)),
    ]
    batch_df = create_df(spark, schema_of(id=LONG), [(row_id,) for row_id in ids])
    range_filter = build_id_range_filter(batch_df, "id")
    assert (
        range_filter.size == batch_df.where(range_filter.condition).count() == len(ids)
    )
    assert spark.range(10_000_000).where(range_filter.condition).count() < 1_000_000


@pytest.mark.parametrize(
    ("threshold", "limit"), [("10MB", 10 * 2**20), ("2k", 2048), ("7", 7)]
)
def test_fits_broadcast_uses_session_threshold(spark, threshold, limit):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(spark, limit)
        assert not fits_broadcast(spark, limit + 1)


@pytest.mark.parametrize(
    ("name_length", "join"), [(5, "BroadcastHashJoin"), (5000, "SortMerge")]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, name_length, join
):
    lookup_df = spark.range(100).withColumn("name", repeat(lit("x"), name_length))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = spark.range(50).join(materialize_lookup(lookup_df), "id")
        assert len(joined_df.collect()) == 50
    assert join in get_physical_plan(joined_df)


def test_prefilter_is_skipped_when_keys_cannot_be_broadcast(spark):
    assert values(prefilter_by_keys(spark.range(5), spark.range(2), 2), "id") == [0, 1]
    with changed_settings(spark, NO_BROADCASTS):
        assert prefilter_by_keys(spark.range(5), spark.range(2), 2).count() == 5
