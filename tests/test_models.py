"""Test models against brute force where an exact result exists, and on holdout data otherwise."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from stallbook.models import (
    expected_sales,
    forecast,
    name_clusters,
    pricing,
    queries,
    segments,
)
from stallbook.models.recommendations import (
    evaluate_recommendations as suggestions_after,
)
from stallbook.sources.dataset import Dataset
from tests.support import (
    query_with_views,
    reference_components,
    money,
    rows,
    sale,
    sales,
    vendors,
)


def is_within_one_edit(first, second):
    shorter, longer = sorted((first, second), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[prefix_len + 1 :] in (shorter[prefix_len:], shorter[prefix_len + 1 :])


def compute_brute_force_clusters(vendor_rows):
    """Map each vendor ID to the set of IDs in its cluster. Lowercasing bytes affects only A-Z."""
    names = {
        vendor_id: (name or "").strip(" ").encode().lower().decode()
        for vendor_id, name in vendor_rows
    }
    named_ids = [vendor_id for vendor_id, name in names.items() if name]
    edges = [
        (a, b)
        for a, b in combinations(named_ids, 2)
        if is_within_one_edit(names[a], names[b])
    ]
    return reference_components(edges + [(vendor_id, vendor_id) for vendor_id in names])


def test_name_clusters_and_revenue_match_brute_force(spark, on_all_inputs, medium_dir):
    def check(folder):
        revenue_by_vendor = Counter(
            dict(
                query_with_views(
                    folder, "SELECT vendor_id, sum(amount) FROM sales GROUP BY 1"
                )
            )
        )
        clusters = compute_brute_force_clusters(
            query_with_views(folder, "FROM pos_vendors")
        )
        assert rows(queries.vendor_name_clusters(spark, folder)) == [
            (
                vendor_id,
                min(cluster),
                len(cluster),
                sum(revenue_by_vendor[member] or 0 for member in cluster),
            )
            for vendor_id, cluster in sorted(clusters.items())
        ]

    on_all_inputs(check, medium_dir)


def test_names_within_one_edit_at_any_position_are_clustered(spark):
    rng = random.Random(6)
    names = ["a", "b", "É", "é!", "xy🎡", "xy", "\tab", "swap", "sawp", " ", None]
    block_len = name_clusters.BLOCK_LENGTH
    for length in (
        5,
        block_len - 1,
        block_len,
        block_len + 1,
        2 * block_len,
        2 * block_len + 1,
    ):
        for position in {
            0,
            1,
            block_len - 1,
            block_len,
            block_len + 1,
            length - 1,
            length,
        }:
            name = "".join(rng.choices("abcdefgh", k=length))
            edited = (
                name[:position]
                + rng.choice(["", "z"])
                + name[position + rng.randrange(2) :]
            )
            names += [name, edited, f"Q{name[1:-1]}Q"]
    clusters_df = name_clusters.clusters(vendors(spark, *names), sales(spark))
    expected = compute_brute_force_clusters(enumerate(names, start=1))
    assert dict(rows(clusters_df, "vendor_id", "cluster_id")) == {
        v: min(c) for v, c in expected.items()
    }


def assert_matches_newton_fit(result_rows):
    """Assert that results match a Poisson regression with one indicator per vendor and per day."""
    vendor_ids, days, actual, expected, performance = map(np.array, zip(*result_rows))
    design = np.hstack(
        [factor[:, None] == np.unique(factor) for factor in (vendor_ids, days)]
    )
    fitted = actual.astype(float)
    for _ in range(25):
        weights = np.sqrt(fitted)
        target = np.log(fitted) + (actual - fitted) / fitted
        fitted = np.exp(
            design @ np.linalg.lstsq(design * weights[:, None], target * weights)[0]
        )
    np.testing.assert_allclose(expected, fitted, rtol=1e-3)
    np.testing.assert_allclose(performance, actual / expected)


def test_expected_sales_match_every_vendor_and_day_total(spark, on_all_inputs):
    daily_counts_sql = "SELECT vendor_id, sale_date, count(*) FROM sales WHERE vendor_id NOT NULL GROUP BY ALL"

    def check(folder):
        result_rows = rows(queries.vendor_day_expected_sales(spark, folder))
        assert [row[:3] for row in result_rows] == sorted(
            query_with_views(folder, daily_counts_sql)
        )
        if result_rows:
            assert_matches_newton_fit(result_rows)

    on_all_inputs(check)


def test_expected_sales_converge_when_vendor_date_ranges_barely_overlap(spark):
    rng = random.Random(7)
    transactions = [
        sale(0, f"{date(2024, 1, 1) + timedelta(2 * vendor + day)}T12:00:00", vendor)
        for vendor in range(12)
        for day in range(3)
        for _ in range(rng.choice([1, 2, 30]))
    ]
    assert_matches_newton_fit(
        rows(expected_sales.compute_expected_daily_sales(sales(spark, *transactions)))
    )


def compute_centroid_distances(profiles, labels):
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    distances = {
        label: ((profiles - centroid) ** 2).sum(axis=1)
        for label, centroid in centroids.items()
    }
    assigned_distances = np.array(
        [distances[label][i] for i, label in enumerate(labels)]
    )
    return assigned_distances, np.min(list(distances.values()), axis=0)


def test_segments_converge_with_inertia_no_worse_than_six_hour_buckets(
    spark, on_all_inputs, medium_dir
):
    sale_hours_sql = """
        SELECT vendor_id, list(hour(sale_time)) FROM sales JOIN pos_vendors USING (vendor_id)
        GROUP BY 1 ORDER BY 1
    """

    def check(folder):
        result_rows = rows(queries.vendor_segments(spark, folder))
        vendor_hours = query_with_views(folder, sale_hours_sql)
        assert [row[:2] for row in result_rows] == [
            (vendor_id, len(hours)) for vendor_id, hours in vendor_hours
        ]
        if not result_rows:
            return
        counts = np.array(
            [np.bincount(hours, minlength=24) for _, hours in vendor_hours]
        )
        profiles = counts / counts.sum(axis=1, keepdims=True)
        labels = np.array([row[2] for row in result_rows])
        assigned_distances, nearest_distances = compute_centroid_distances(
            profiles, labels
        )
        baseline_distances, _ = compute_centroid_distances(
            profiles, counts.reshape(-1, 4, 6).sum(2).argmax(1)
        )
        assert set(labels) <= {0, 1, 2, 3}
        np.testing.assert_allclose(
            [row[3] for row in result_rows], assigned_distances, atol=1e-12
        )
        assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
        assert assigned_distances.sum() <= baseline_distances.sum() + 1e-12

    on_all_inputs(check, medium_dir)


def test_identical_vendors_share_one_segment(spark):
    sales_df = sales(
        spark, *(sale(vendor_id, vendor=vendor_id) for vendor_id in (1, 2, 3))
    )
    segments_df = segments.segment_by_time_of_day(
        sales_df, vendors(spark, "A", "B", "C")
    )
    assert set(rows(segments_df, "segment", "squared_distance")) == {(2, 0.0)}


def test_forecast_covers_every_product_and_day(spark, on_all_inputs):
    actual_sales_sql = """
        SELECT p.product_id, day::DATE, count(sale_date)
        FROM pos_products p
        CROSS JOIN generate_series(DATE '2024-03-04', DATE '2024-03-17', INTERVAL 1 DAY) d(day)
        LEFT JOIN sales s ON s.product_id = p.product_id AND sale_date = day
        GROUP BY ALL
    """

    def check(folder):
        result_rows = rows(queries.product_demand_forecast(spark, folder))
        assert [row[:3] for row in result_rows] == sorted(
            query_with_views(folder, actual_sales_sql)
        )
        assert all(0 <= row[3] < math.inf for row in result_rows)

    on_all_inputs(check)


def test_forecast_outperforms_seasonal_naive_baseline(spark, real_dir):
    daily_rows = query_with_views(
        real_dir, "SELECT product_id, sale_date, count(*) FROM sales GROUP BY ALL"
    )
    sales_counts = Counter(
        {(product, day): count for product, day, count in daily_rows}
    )
    last_monday = queries.HOLD_OUT_FROM - timedelta(7)
    error = baseline_error = 0
    for product, day, actual, predicted in rows(
        queries.product_demand_forecast(spark, real_dir)
    ):
        error += (actual - predicted) ** 2
        baseline_error += (
            actual - sales_counts[product, last_monday + timedelta(day.weekday())]
        ) ** 2
    assert error < baseline_error


def test_holdout_sales_do_not_leak_into_predictions(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    cut_off = queries.HOLD_OUT_FROM
    is_holdout = col("sale_date") >= cut_off

    def collect_forecasts(sales_df):
        forecast_df = forecast.forecast_demand(sales_df, dataset.products, cut_off)
        return [row[-1] for row in rows(forecast_df.drop("actual_sales"))]

    def collect_estimates(sales_df):
        return rows(pricing.impute_amounts(sales_df, cut_off).drop("amount"))

    assert collect_forecasts(dataset.sales.where(~is_holdout)) == pytest.approx(
        collect_forecasts(dataset.sales)
    )
    perturbed_df = dataset.sales.withColumn(
        "amount", col("amount") + is_holdout.cast("int")
    )
    assert collect_estimates(perturbed_df) == collect_estimates(dataset.sales)


def test_missing_and_holdout_amounts_get_finite_estimates(spark, on_all_inputs):
    expected_sql = """
        SELECT transaction_id, if(amount IS NULL, 'missing', 'held_out'), amount FROM sales
        WHERE amount IS NULL OR sale_date >= '2024-03-04'
    """

    def check(folder):
        result_rows = rows(queries.estimate_missing_amounts(spark, folder))
        assert [row[:3] for row in result_rows] == sorted(
            query_with_views(folder, expected_sql)
        )
        assert all(math.isfinite(row[3]) for row in result_rows)

    on_all_inputs(check)


def test_imputation_halves_error_of_product_mean_baseline(spark, real_dir):
    [(baseline_error,)] = query_with_views(
        real_dir,
        """
        WITH training AS (FROM sales WHERE sale_date < '2024-03-04')
        SELECT median(abs(amount - coalesce(mean, (SELECT avg(amount) FROM training))))
        FROM sales
        LEFT JOIN (SELECT product_id, avg(amount) mean FROM training GROUP BY 1) USING (product_id)
        WHERE sale_date >= '2024-03-04'
        """,
    )
    holdout_rows = rows(
        queries.estimate_missing_amounts(spark, real_dir).where("kind = 'held_out'")
    )
    error = statistics.median(
        abs(float(amount) - estimate) for *_, amount, estimate in holdout_rows
    )
    assert error <= baseline_error / 2


def test_imputation_returns_zero_without_training_data(spark):
    holdout_df = sales(spark, sale(1), sale(2, quantity=None, amount=None))
    imputed_df = pricing.impute_amounts(holdout_df, date(2020, 1, 1))
    assert rows(imputed_df, "transaction_id", "estimated_amount") == [
        (1, 0.0),
        (2, 0.0),
    ]


def menus(folder, cut_off=queries.HOLD_OUT_MENUS_FROM, until=date.max):
    """Return the catalog products each vendor sold before `cut_off` and from then to `until`."""
    train_menus = defaultdict(set)
    holdout_menus = defaultdict(set)
    for vendor, product, day in query_with_views(
        folder,
        """
        SELECT vendor_id, product_id, sale_date
        FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
        """,
    ):
        if day <= until:
            (train_menus if day < cut_off else holdout_menus)[vendor].add(product)
    return train_menus, holdout_menus


def rank_products_by_popularity(folder, train_menus):
    vendor_counts = Counter(
        product for menu in train_menus.values() for product in menu
    )
    catalog = [
        product_id
        for (product_id,) in query_with_views(
            folder, "SELECT product_id FROM pos_products"
        )
    ]
    return (
        sorted(catalog, key=lambda product: (-vendor_counts[product], product)),
        vendor_counts,
    )


@pytest.mark.parametrize("limits", [{}, {"BLOCK_ITEMS": 40, "SHARD_MENUS": 3}])
def test_recommendations_match_brute_force(spark, on_all_inputs, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(f"stallbook.models.recommendations.{name}", limit)

    def check(folder):
        train_menus, holdout_menus = menus(folder)
        catalog, vendor_counts = rank_products_by_popularity(folder, train_menus)
        expected = []
        for vendor, menu in sorted(train_menus.items()):
            scores = Counter()
            for other_menu in train_menus.values():
                weight = sum(
                    1 / vendor_counts[product] for product in menu & other_menu
                ) / len(other_menu)
                scores.update(dict.fromkeys(other_menu, weight))
            candidates = [product for product in catalog if product not in menu]
            for rank, candidate in enumerate(
                sorted(candidates, key=lambda p: -round(scores[p], 9))[:5], 1
            ):
                score = pytest.approx(scores[candidate], abs=1e-8)
                expected.append(
                    (vendor, rank, candidate, score, candidate in holdout_menus[vendor])
                )
        assert rows(queries.menu_recommendations(spark, folder)) == expected

    on_all_inputs(check)


@pytest.mark.parametrize(
    ("cut_off", "until"),
    [
        (date(2024, 1, 8), date(2024, 1, 31)),
        (queries.HOLD_OUT_MENUS_FROM, date(2099, 1, 1)),
    ],
    ids=["within the training days", "on the held-out days"],
)
def test_recommendations_outperform_popularity_baseline(
    spark, medium_dir, cut_off, until
):
    train_menus, holdout_menus = menus(medium_dir, cut_off, until)
    catalog, _ = rank_products_by_popularity(medium_dir, train_menus)
    baseline_hits = sum(
        len(
            holdout_menus[vendor].intersection(
                [p for p in catalog if p not in menu][:5]
            )
        )
        for vendor, menu in train_menus.items()
    )
    dataset = Dataset(spark, medium_dir)
    sales_df = dataset.sales.where(col("sale_date") <= until)
    recommendations_df = suggestions_after(
        sales_df, dataset.vendors, dataset.products, cut_off
    )
    assert recommendations_df.where("sold_later").count() > baseline_hits


def test_itemset_support_counts_identical_and_single_product_menus(answer):
    products_by_vendor_day = {
        (1, 1): [1, 2, 10],
        (2, 1): [10, 2, 1, 1],
        (1, 2): [1, 2, 3],
        (3, 1): [1, 99],
    }
    transactions = [
        sale(0, f"2024-03-0{day}T12:00:00", vendor, product)
        for (vendor, day), menu in {**products_by_vendor_day, (None, 1): [1, 3]}.items()
        for product in menu
    ]
    catalog = [(product_id, None, None) for product_id in (1, 2, 3, 10)]
    assert answer(queries.frequent_menu_sets, transactions, pos_products=catalog) == [
        ("1,10", 2, 2, 0.5),
        ("1,2", 2, 3, 0.75),
        ("1,2,10", 3, 2, 0.5),
        ("2,10", 2, 2, 0.5),
    ]


def test_elasticity_uses_prices_from_half_to_twice_list_price(answer):
    # Product 1 sells half as much at twice the price. Both prices of product 3 round to 2.01.
    line_items = [(1, 4, 4), (1, 2, 4), (1, 1, 4), (1, 1, 4.01), (1, -1, -2)]
    line_items += [(2, 1, 2), (2, 1, 3), (3, 2, 4.01), (3, 1, 2.01)]
    transactions = [
        sale(i, "2024-03-01T12:00:00", 1, *item) for i, item in enumerate(line_items)
    ]
    catalog = [(product_id, None, money(2)) for product_id in (1, 2, 3)]
    assert answer(queries.price_elasticity, transactions, pos_products=catalog) == [
        (1, 3, 3, -1.0),
        (2, 2, 2, 0.0),
    ]
