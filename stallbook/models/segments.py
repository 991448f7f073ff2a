"""Vendor segmentation by hourly sales distribution.

Uses k-means initialised from each vendor's busiest quarter of the day. Each iteration can only
improve on that initial assignment, and the result does not depend on a random seed. Spark's
built-in k-means does not accept a custom initialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    expr,
    lit,
    transform,
    zip_with,
)

from stallbook.functions.literals import array_literal
from stallbook.functions.measures import total_transactions
from stallbook.schemas import INT
from stallbook.storage.scratch import checkpoint

NUM_SEGMENTS = 4
HOURS = 24
CONVERGENCE_THRESHOLD = 0.01
DISTANCE_EPSILON = 1e-12

Centroids = dict[int, Sequence[float]]


def _per_hour(template: str) -> Column:
    """Build an array column by formatting the SQL expression `template` with each `{hour}`."""
    return expr(
        f"array({', '.join(template.format(hour=hour) for hour in range(HOURS))})"
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared distance to each segment's centroid, or null if the segment has none."""

    def squared_distance_to(centroid: Column) -> Column:
        return _total(zip_with("profile", centroid, lambda x, mean: (x - mean) ** 2))

    centroid_array = array_literal(
        [centroids.get(segment) for segment in range(NUM_SEGMENTS)], "array<double>"
    )
    return transform(centroid_array, squared_distance_to)


def _argmin(values: Column) -> Column:
    return (array_position(values, array_min(values)) - 1).cast(INT)


def _build_hourly_profiles(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute each catalogued vendor's share of sales per hour and busiest `quarter` of the day."""
    counts = (
        sales.withColumn("hour", F.hour("sale_time"))
        .groupBy("vendor_id")
        .agg(total_transactions(), _per_hour("count_if(hour = {hour})").alias("hourly"))
    )
    quarter_hours = HOURS // NUM_SEGMENTS
    negated_totals = (
        -_total(F.slice("hourly", start, quarter_hours))
        for start in range(1, HOURS, quarter_hours)
    )
    return counts.join(vendors.select("vendor_id"), "vendor_id").select(
        "vendor_id",
        "total_transactions",
        _argmin(array(*negated_totals)).alias("quarter"),
        transform("hourly", lambda count: count / col("total_transactions")).alias(
            "profile"
        ),
    )


def _reseed_empty_segment(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty segment with the vendor farthest from its nearest centroid.

    The centroids are returned unchanged if every vendor already coincides with one.
    """
    empty_segments = set(range(NUM_SEGMENTS)) - set(centroids)
    if not empty_segments:
        return centroids
    distances = profiles.withColumn("misfit", array_min(_squared_distances(centroids)))
    farthest = distances.orderBy(desc("misfit"), "vendor_id").first()
    return (
        centroids
        if farthest.misfit < DISTANCE_EPSILON
        else {**centroids, min(empty_segments): farthest.profile}
    )


def _update_centroids(
    profiles: DataFrame, old_segment: Column, new_segment: Column
) -> tuple[Centroids, float]:
    """Return the centroids under `new_segment` and the fraction of vendors reassigned."""
    segment_stats = (
        profiles.select(new_segment.alias("new"), old_segment.alias("old"), "profile")
        .groupBy("new")
        .agg(
            F.count("*").alias("members"),
            count_if(col("new") != col("old")).alias("newcomers"),
            _per_hour("avg(profile[{hour}])").alias("mean"),
        )
        .collect()
    )
    num_vendors = sum(row.members for row in segment_stats)
    num_reassigned = sum(row.newcomers for row in segment_stats)
    return {row.new: row.mean for row in segment_stats}, num_reassigned / max(
        num_vendors, 1
    )


def segment_by_time_of_day(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each active vendor's segment (0 to 3) and squared distance to the segment centroid."""
    profiles = checkpoint(_build_hourly_profiles(sales, vendors))
    segment = col("quarter")
    centroids, _ = _update_centroids(profiles, segment, segment)
    while centroids:
        reseeded_centroids = _reseed_empty_segment(profiles, centroids)
        nearest_segment = _argmin(_squared_distances(reseeded_centroids))
        next_centroids, reassigned_fraction = _update_centroids(
            profiles, segment, nearest_segment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and len(
            reseeded_centroids
        ) == len(centroids):
            break
        segment = nearest_segment
        centroids = next_centroids
    return profiles.withColumn("segment", segment).select(
        "vendor_id",
        "total_transactions",
        "segment",
        _squared_distances(centroids)[col("segment")].alias("squared_distance"),
    )
