"""Expected sales per vendor and day, given the vendor's total volume and the day's traffic.

This is the quasi-independence model of a contingency table with missing cells, fitted by iterative
proportional fitting (IPF) with Anderson acceleration (Walker and Ni, 2011). Vendor factors are
derived from the day factors, so each iteration scans the vendors once and collects only per-day
aggregates to the driver.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    log,
    posexplode,
    struct,
)

from stallbook.functions.literals import (
    array_literal,
    days_literal,
    create_single_row_df,
)
from stallbook.functions.measures import total_transactions
from stallbook.storage.scratch import checkpoint

TOLERANCE = 2e-4
EPSILON = 1e-11
HISTORY_SIZE = 128
MAX_ITERATIONS = 2000


class _FitState(NamedTuple):
    """Fit state for one set of day factors, with every vendor's total matched exactly."""

    log_factors: np.ndarray
    correction: np.ndarray
    loss: float
    converged: bool


def _compute_expected_counts(vendors: DataFrame, log_factors: np.ndarray) -> DataFrame:
    """Allocate each vendor's total across its active days in proportion to the day factors."""
    day_factors = array_literal(np.exp(log_factors).tolist(), "double")

    def add_factor(acc: Column, day: Column) -> Column:
        return acc + day_factors[day["day_no"]]

    vendor_factor = col("vendor_total") / aggregate("days", lit(0.0), add_factor)
    return (
        vendors.withColumn("vendor_factor", vendor_factor)
        .select("vendor_id", "vendor_factor", inline("days"))
        .withColumn("expected", col("vendor_factor") * day_factors[col("day_no")])
    )


def _evaluate_fit(
    vendors: DataFrame, observed: np.ndarray, log_factors: np.ndarray
) -> _FitState:
    by_day = _compute_expected_counts(vendors, log_factors).groupBy("day_no")
    loss = F.sum(col("total_transactions") * -log("expected"))
    daily_stats = sorted(
        by_day.agg(F.sum("expected"), F.min("expected"), loss).collect()
    )
    _, fitted, min_expected, losses = np.array(daily_stats, dtype=float).T
    correction = np.log(observed / fitted)
    # The error in any cell is bounded by the sum of the absolute errors in the daily totals.
    within_tolerance = np.abs(fitted - observed).sum() <= TOLERANCE * min_expected.min()
    converged = within_tolerance or np.abs(correction).max() < EPSILON
    return _FitState(log_factors, correction, losses.sum(), converged)


def _extrapolate(history: deque[_FitState], observed: np.ndarray) -> np.ndarray:
    """Apply Anderson acceleration: combine recent IPF steps to minimise the weighted residual."""
    residuals = np.array([state.correction for state in history]) * np.sqrt(observed)
    steps = np.array([state.log_factors + state.correction for state in history])
    coefficients = np.linalg.lstsq(
        np.diff(residuals, axis=0).T, residuals[-1], rcond=None
    )[0]
    delta = -coefficients @ np.diff(steps, axis=0)
    return steps[-1] + delta / max(1.0, np.abs(delta).max() / 10)


def _fit_day_factors(vendors: DataFrame, observed: np.ndarray) -> np.ndarray:
    history = deque(
        [_evaluate_fit(vendors, observed, np.zeros_like(observed))], HISTORY_SIZE
    )
    for _ in range(MAX_ITERATIONS):
        current = history[-1]
        if current.converged:
            return current.log_factors
        candidate = _evaluate_fit(vendors, observed, _extrapolate(history, observed))
        if (
            len(history) == 1
            or candidate.loss <= current.loss + EPSILON * observed.sum()
        ):
            history.append(candidate)
        else:
            # Extrapolation increased the loss. Restart with a plain IPF step, which never does.
            history = deque([current], HISTORY_SIZE)
    raise ArithmeticError(f"the day factors did not settle in {MAX_ITERATIONS} passes")


def compute_expected_daily_sales(sales: DataFrame) -> DataFrame:
    """Return each vendor's actual and expected transaction counts for each day it had sales.

    Expected counts are the product of a vendor factor and a day factor, and they sum to the
    observed total for every vendor and every day.
    """
    vendor_sales = sales.dropna(subset=["vendor_id"])
    counts = checkpoint(
        vendor_sales.groupBy("vendor_id", "sale_date").agg(total_transactions())
    )
    daily_totals = sorted(
        counts.groupBy("sale_date").sum("total_transactions").collect()
    )
    dates = days_literal([day.isoformat() for day, _ in daily_totals])
    calendar = create_single_row_df(
        sales.sparkSession, posexplode(dates).alias("day_no", "sale_date")
    )

    # The number of dates bounds the size of both the broadcast and each vendor's `days` array.
    vendors = checkpoint(
        counts.join(broadcast(calendar), "sale_date")
        .groupBy("vendor_id")
        .agg(
            F.sum("total_transactions").alias("vendor_total"),
            collect_list(struct("day_no", "sale_date", "total_transactions")).alias(
                "days"
            ),
        )
    )
    observed = np.array([total for _, total in daily_totals], dtype=float)
    return _compute_expected_counts(
        vendors, _fit_day_factors(vendors, observed) if daily_totals else observed
    ).select(
        *counts.columns,
        col("expected").alias("expected_transactions"),
        (col("total_transactions") / col("expected")).alias("performance"),
    )
