"""Disaster recovery: rebuild a warehouse from the staging files alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from stallbook.plans.load import LoadResult, load
from stallbook.plans.warehouse import Warehouse
from stallbook.schemas import TRANSACTIONS
from stallbook.sources.staging_lines import parse_and_quarantine


def rebuild_from_staging(warehouse: Warehouse, staging_lines: DataFrame) -> LoadResult:
    """Load the last valid line of each transaction and quarantine invalid lines in `bad_lines`.

    Staging contains no catalogs, so the vendor and product dimensions stay empty until the next
    regular load.
    """
    sales = parse_and_quarantine(
        staging_lines, f"{warehouse.location}/bad_lines/attempt=a{uuid.uuid4().hex}"
    )
    transactions = sales.withColumnRenamed("sale_time", "sold_at").select(
        *TRANSACTIONS.names
    )
    return load(warehouse, transactions, unique_ids=True)
