"""Concurrency and retry helpers for job steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import timedelta
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=2)

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Submit independent steps to Spark concurrently and return their results in order.

    Waits for every step to finish before returning or raising.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(step)) for step in steps
        ]
    return [future.result() for future in futures]


def retry_once(step: Callable[[], Result], delay: timedelta) -> Result:
    """Run an idempotent `step`, retrying once after `delay` if it fails."""
    try:
        return step()
    except Exception:
        log.exception("step failed; retrying in %s", delay)
    time.sleep(delay.total_seconds())
    return step()
