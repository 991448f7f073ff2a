"""Discovery of named queries: functions that take a Spark session and an input directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "maintenance",
    "streaming",
    "reports",
    "audits",
    "insights",
    "sketches",
    "models",
)


def discover_queries(packages: Iterable[str] = PACKAGES) -> dict[str, Query]:
    """Return the queries in each package's `queries` module, keyed by function name."""
    return {
        name: member
        for package in packages
        for name, member in vars(import_module(f"stallbook.{package}.queries")).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
