"""End-to-end tests for the text query CLI."""

import pytest

from stallbook.llm.__main__ import main
from tests.support import query_with_views


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out


def test_writes_result_as_parquet(spark, small_dir, tmp_path):
    main(
        ["license_findings", "--tables", small_dir, "--output", f"{tmp_path}/found"],
        spark,
    )
    row_count = spark.read.parquet(f"{tmp_path}/found").count()
    assert [(row_count,)] == query_with_views(
        small_dir, "SELECT count(*) FROM documents"
    )
