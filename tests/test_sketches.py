"""Tests that approximate reports stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right

from stallbook.definitions import get_sql_definition
from stallbook.sketches import queries, sampling, tickets
from tests.support import query_with_views, assert_matches_sql, rows, sale, sales


def test_distinct_counts_are_within_five_percent(spark, on_all_inputs, medium_dir):
    exact_counts_sql = """
        SELECT coalesce(day, month, 'all'), count(*), count(DISTINCT vendor_id),
            count(DISTINCT sale_time)
        FROM (SELECT *, sale_date::VARCHAR AS day, left(day, 7) AS month FROM sales)
        GROUP BY ROLLUP (month, day)
    """

    def check(data_dir):
        exact = {
            period: counts
            for period, *counts in query_with_views(data_dir, exact_counts_sql)
        }
        estimated = rows(queries.approx_active_vendors(spark, data_dir))
        assert sorted(row[1] for row in estimated) == sorted(exact)
        for grain, period, transaction_count, *estimates in estimated:
            assert grain == {10: "day", 7: "month", 3: "all"}[len(period)]
            assert transaction_count == exact[period][0]
            for estimate, exact_count in zip(estimates, exact[period][1:]):
                assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)

    on_all_inputs(check, medium_dir)


def assert_within_one_percent_of_rank(sorted_amounts, percentiles):
    size = len(sorted_amounts)
    for percent, amount in zip(tickets.PERCENTILES, percentiles, strict=True):
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        assert min_rank <= max_rank
        assert max_rank >= (percent - 1) * size // 100
        assert min_rank <= math.ceil((percent + 1) * size / 100)


def test_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, on_all_inputs, medium_dir
):
    amounts_sql = """
        SELECT vendor_id, list(amount ORDER BY amount) FROM sales
        WHERE vendor_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1 ORDER BY 1
    """

    def check(data_dir):
        actual = rows(queries.approx_ticket_quantiles(spark, data_dir))
        for row, (vendor_id, sorted_amounts) in zip(
            actual, query_with_views(data_dir, amounts_sql), strict=True
        ):
            assert row[:2] == (vendor_id, len(sorted_amounts))
            assert_within_one_percent_of_rank(sorted_amounts, row[2:])

    on_all_inputs(check, medium_dir)


def test_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    large_df = spark.range(200_000).selectExpr(
        "1L AS vendor_id", "CAST(id AS decimal(18,2)) AS amount"
    )
    [(_, _, *percentiles)] = rows(tickets.ticket_percentiles(large_df))
    assert_within_one_percent_of_rank(range(200_000), percentiles)


def test_frequent_pairs_match_exact_results(spark, on_all_inputs, medium_dir):
    query = queries.approx_frequent_pairs

    def check(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, get_sql_definition(query))

    on_all_inputs(check, medium_dir)


def test_borderline_frequent_pair_is_found_in_long_tail_data(spark):
    long_tail_df = spark.range(100_000).selectExpr(
        "if(id % 1000 = 0, -1, id) vendor_id", "1L product_id"
    )
    assert rows(tickets.frequent_pairs(long_tail_df)) == [(-1, 1, 100)]


def test_revenue_estimates_are_within_sampling_error(spark, on_all_inputs, medium_dir):
    daily_totals_sql = """
        SELECT sale_date, count(*), coalesce(sum(amount), 0), coalesce(sum(amount::DOUBLE ** 2), 0)
        FROM sales GROUP BY 1 ORDER BY 1
    """

    def check(data_dir):
        estimated = rows(queries.approx_revenue_from_sample(spark, data_dir))
        exact = query_with_views(data_dir, daily_totals_sql)
        assert [row[0] for row in estimated] == [row[0] for row in exact]
        within_tolerance = [
            abs(sample_size - count / 10) <= 1 + 1.2 * math.sqrt(count)
            and abs(estimate - revenue) <= 12 * math.sqrt(sum_of_squares)
            for (_, sample_size, estimate), (_, count, revenue, sum_of_squares) in zip(
                estimated, exact
            )
        ]
        assert sum(within_tolerance) >= 0.95 * len(within_tolerance)

    on_all_inputs(check, medium_dir)


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    transactions = [sale(transaction_id) for transaction_id in range(-500, 500)]
    sample = rows(sampling.draw_sample(sales(spark, *transactions)))
    random.Random(0).shuffle(transactions)
    assert (
        rows(sampling.draw_sample(sales(spark, *transactions).repartition(5))) == sample
    )
    assert 70 < len(sample) < 130
