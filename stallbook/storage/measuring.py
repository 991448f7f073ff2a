"""Collect DataFrame metrics in the same pass as the write."""

from __future__ import annotations

import time
from collections.abc import Callable
from queue import Empty, SimpleQueue
from threading import Thread
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

GRACE_SECONDS = 1


class Stats(SimpleNamespace):
    """The row count (`size`) and each requested aggregate, exposed as attributes."""


def save_with_stats(
    rows: DataFrame, save_fn: Callable[[DataFrame], DataFrame], **aggregates: Column
) -> tuple[DataFrame, Stats]:
    """Save `rows` and return the saved DataFrame with its `Stats`.

    `save_fn` writes a DataFrame and reads it back. It must not shuffle: retried tasks are counted
    exactly once only in a job's final stage.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in {"size": count("*"), **aggregates}.items()
    ]
    observation = Observation()
    start_time = time.monotonic()
    saved_df = save_fn(rows.observe(observation, *agg_exprs))

    # Observations arrive over Spark's listener bus, which drops events when it is overloaded.
    # Wait about as long as a second pass would take, then fall back to recomputing the metrics.
    metrics_queue: SimpleQueue[dict] = SimpleQueue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        metrics = metrics_queue.get(
            timeout=time.monotonic() - start_time + GRACE_SECONDS
        )
    except Empty:
        metrics = saved_df.agg(*agg_exprs).first().asDict()
    return saved_df, Stats(**metrics)
