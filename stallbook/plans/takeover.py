"""Cutover from a legacy extractor that wrote plain CSV files and kept its watermark as text.

The legacy files are read in place, never modified, and treated as the start of the staging log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from stallbook.operators.selection import first_per_key
from stallbook.plans.extract import IncrementalExtractor
from stallbook.schemas import TRANSACTIONS
from stallbook.sources.staging_csv import read_staged
from stallbook.storage.files import Location


def read_legacy_watermark(spark: SparkSession, path: str) -> int:
    """Return the watermark in the text file at `path`, or 0 if the file is missing or blank."""
    file = Location(spark, path)
    return int(file.read_text().strip() or 0) if file.exists() else 0


def adopt_legacy_watermark(
    extractor: IncrementalExtractor, watermark_path: str
) -> None:
    """Advance `extractor` to the watermark in `watermark_path`, unless it is already past it."""
    extractor.skip_to(read_legacy_watermark(extractor.spark, watermark_path))


def read_combined_log(extractor: IncrementalExtractor, legacy_path: str) -> DataFrame:
    """Union legacy and current staging, deduplicate by id, and flag legacy rows as `inherited`.

    An extractor that saves its watermark after its rows writes duplicates after a crash. If an id
    appears in both sources, the legacy row takes precedence.
    """
    legacy_rows = read_staged(extractor.spark, legacy_path, header=False).withColumn(
        "inherited", lit(True)
    )
    current_rows = extractor.staged().select(
        *TRANSACTIONS.names, lit(False).alias("inherited")
    )
    key, *value_columns = TRANSACTIONS.names
    return first_per_key(
        legacy_rows.union(current_rows), key, [desc("inherited"), *value_columns]
    )
