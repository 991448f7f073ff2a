"""Deterministic sampling based on a hash of the row id.

Results are independent of row order and partitioning, so a retried task selects the same
rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64


def one_in(n: int, key: Column | str, seed: int = 0) -> Column:
    """Return a sampling predicate that is true with probability `1 / n`."""
    return xxhash64(lit(seed), key) <= -(2**63) + (2**64 - 1) // n
