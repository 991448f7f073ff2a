"""Tests for lossless migration of a legacy extractor's files and watermark, using synthetic data."""

import csv

import pytest

from stallbook.plans.extract import IncrementalExtractor
from stallbook.plans.takeover import (
    read_legacy_watermark,
    adopt_legacy_watermark,
    read_combined_log,
)
from stallbook.sources.staging_csv import HEADER, read_staged
from tests.odd_tables import INVALID_TIMES
from tests.support import log, rows, sale


def write_csv(path, records):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)
    return str(path)


def test_headerless_read_preserves_first_row_and_malformed_timestamps(spark, tmp_path):
    transactions = [
        sale(index, text or None, amount=None)
        for index, text in enumerate(INVALID_TIMES)
    ]
    write_csv(tmp_path / "bare.csv", transactions)
    write_csv(tmp_path / "headed.csv", [HEADER.split(","), (99, "x", None, 1, 1, 16.0)])
    write_csv(tmp_path / "empty.csv", [])
    actual = rows(read_staged(spark, str(tmp_path), header=False))
    assert actual == [*transactions, sale(99, "x", vendor=None, amount=16)]


@pytest.mark.parametrize(
    ("first_line", "header", "complaint"),
    [
        ("1,2024-03-01T12:00:00,1,1,1,2.5", True, "header does not conform"),
        (
            HEADER.replace("vendor_id,product_id", "product_id,vendor_id"),
            True,
            "does not conform",
        ),
        (
            "id,time,vendor,product,quantity,amount",
            False,
            "unreadable transaction_id: id",
        ),
    ],
)
def test_missing_or_invalid_header_raises(
    spark, tmp_path, first_line, header, complaint
):
    (tmp_path / "sales.csv").write_text(
        f"{first_line}\n2,2024-03-01T12:00:00,1,1,1,2.5\n"
    )
    with pytest.raises(Exception, match=complaint):
        rows(read_staged(spark, str(tmp_path), header=header))


def test_missing_or_blank_watermark_defaults_to_zero(spark, tmp_path):
    watermark_path = tmp_path / "mark.txt"
    assert read_legacy_watermark(spark, str(watermark_path)) == 0
    watermark_path.write_text(" \n")
    assert read_legacy_watermark(spark, str(watermark_path)) == 0


def test_legacy_migration_is_idempotent(spark, tmp_path):
    # The legacy extractor wrote sale 2 twice and stopped after sale 3 without saving its watermark.
    legacy_path = write_csv(tmp_path / "old.csv", map(sale, (1, 2, 2, 3)))
    (tmp_path / "mark.txt").write_text("2\n")
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}

    extractor = IncrementalExtractor(spark, f"{tmp_path}/staging", f"{tmp_path}/state")
    for expected_count in (2, 0):
        adopt_legacy_watermark(extractor, f"{tmp_path}/mark.txt")
        assert (
            extractor.run(log(spark, *map(sale, (1, 2, 3, 4)))).row_count
            == expected_count
        )
    assert extractor.mark() == 4
    assert rows(read_combined_log(extractor, legacy_path)) == [
        (*sale(key), key < 4) for key in (1, 2, 3, 4)
    ]
    assert {path: path.read_bytes() for path in original_files} == original_files
