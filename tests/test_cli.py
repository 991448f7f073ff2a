"""End-to-end tests for the CLI commands."""

import json
import shlex

import pytest

from stallbook import cli
from stallbook.streaming.staging_ingest import StagingIngest
from tests import market
from tests.support import query_with_views, feed, log, money, rows, sale

TOTAL = "SELECT sum(amount) FROM fact_sales"


@pytest.fixture
def stallbook(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(command_line):
        cli.main(shlex.split(command_line), spark)
        return capsys.readouterr().out

    return run


def test_every_command_prints_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.__name__, "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_sqlite_to_dashboard_end_to_end(spark, stallbook, sqlite_file, tmp_path):
    source_arg = f"--source sqlite:{sqlite_file}"
    warehouse_arg = f"--warehouse {tmp_path}/star"
    extract_output = stallbook(
        f"extract {source_arg} --staging {tmp_path}/csv --state {tmp_path}/state"
    )
    assert (
        json.loads(extract_output).items()
        >= {"from_id": 0, "to_id": 9, "row_count": 8}.items()
    )
    expected_counts = {"rejected_rows": 2, "new_times": 5, "new_facts": 6}
    assert (
        json.loads(stallbook(f"load {source_arg} {warehouse_arg}")) == expected_counts
    )

    date_args = "--date-start 2024-03-01 --date-end 2024-03-02"
    assert "$17.00" in stallbook(
        f"dashboard {warehouse_arg} --report figures {date_args}"
    )
    assert "$27.00" in stallbook(
        f"dashboard {warehouse_arg} --report figures {date_args} --with-unknown"
    )
    assert "Receipt #" in stallbook(
        f"dashboard {warehouse_arg} --report recent_sales --labels"
    )
    query_args = (
        "--text 'SELECT vendor_name FROM dim_vendor WHERE vendor_id = ?' --values 4"
    )
    assert "Idle" in stallbook(f"sql {warehouse_arg} {query_args}")

    rebuild_output = stallbook(
        f"rebuild --staging {tmp_path}/csv --warehouse {tmp_path}/rebuilt"
    )
    assert json.loads(rebuild_output) == {**expected_counts, "rejected_rows": 0}
    stallbook(f"ingest --staging {tmp_path}/csv --target {tmp_path}/salvaged --drain")
    assert StagingIngest(spark, f"{tmp_path}/salvaged").records.read().count() == 6


def test_sales_recorded_in_new_store_are_loaded_incrementally(
    spark, stallbook, small_dir, tmp_path
):
    store_path = f"{tmp_path}/store"
    stallbook(f"setup --source {small_dir} --store {store_path}")
    stallbook(f"record --lines {small_dir}/till_lines.parquet --store {store_path}")
    stallbook(f"repeat --source {store_path} --root {tmp_path} --drain")
    stallbook(f"record --lines {small_dir}/till_lines.parquet --store {store_path}")
    entry = json.loads(stallbook(f"cycle --source {store_path} --root {tmp_path}"))

    [(line_count, timestamp_count)] = query_with_views(
        small_dir, "SELECT count(*), count(rung_at) FROM till_lines"
    )
    assert (entry["cycle_no"], entry["from_id"], entry["to_id"]) == (
        2,
        line_count,
        2 * line_count,
    )
    assert entry["fact_rows"] == 2 * timestamp_count


def test_repeat_ingests_from_landing_directory(spark, stallbook, small_dir, tmp_path):
    log(spark, *market.FIRST_BATCH).write.parquet(f"{tmp_path}/landing/first")
    stallbook(
        f"repeat --source {small_dir} --root {tmp_path} --landing {tmp_path}/landing --drain"
    )
    assert "29.50" in stallbook(
        f"sql --warehouse {tmp_path}/warehouse --text '{TOTAL}'"
    )


@pytest.mark.parametrize(
    ("job", "reader", "expected"),
    [
        (
            "staging",
            "rebuild --staging {target} --warehouse {target}-star",
            '"new_facts": 6',
        ),
        ("star", f"sql --warehouse {{target}} --text '{TOTAL}'", "29.50"),
        ("leaderboard", "peek --live-report leaderboard --target {target}", "North"),
        ("sessions", "peek --live-report sessions --target {target}", "23:59:59.999"),
    ],
)
def test_streaming_jobs(spark, stallbook, sqlite_file, tmp_path, job, reader, expected):
    log(spark, *market.FIRST_BATCH).write.parquet(f"{tmp_path}/landing/first")
    input_args = f"--landing {tmp_path}/landing --source sqlite:{sqlite_file}"
    stallbook(f"follow --job {job} {input_args} --target {tmp_path}/out --drain")
    assert expected in stallbook(reader.format(target=f"{tmp_path}/out"))


def test_warehouse_maintenance_commands(spark, stallbook, warehouse, tmp_path):
    feed(spark, 1, sale(20, amount=100)).write.parquet(f"{tmp_path}/feed")
    warehouse_arg = f"--warehouse {warehouse.location}"
    assert "inserted" in stallbook(f"correct --feed {tmp_path}/feed {warehouse_arg}")
    unused_paths = json.loads(stallbook(f"compact {warehouse_arg}"))
    assert sum(path.endswith("sale_date=2024-03-01") for path in unused_paths) == 2
    assert "vendor_id_unknown" in stallbook(f"verify {warehouse_arg}")
    stallbook(f"--output {tmp_path}/summary summarize {warehouse_arg}")
    assert rows(spark.read.parquet(f"{tmp_path}/summary"))[0][1:5] == (
        1,
        2,
        3,
        money(105),
    )


def test_legacy_migration_commands(stallbook, odd_dir, sqlite_file, tmp_path):
    # Create a synthetic legacy staging file and watermark.
    (tmp_path / "old.csv").write_text("7,as it was,1,1,1,16.0\n")
    (tmp_path / "mark.txt").write_text("7")
    source_arg = f"--source sqlite:{sqlite_file}"
    warehouse_arg = f"--warehouse {tmp_path}/star"
    legacy_args = f"--old-staging {tmp_path}/old.csv --old-mark {tmp_path}/mark.txt"
    output = stallbook(
        f"takeover {legacy_args} {source_arg} --staging {tmp_path}/csv --state {tmp_path}/state"
    )
    assert (output.count("true"), output.count("false")) == (1, 2)

    # The legacy star schema already has one of the source's five timestamps: midnight on 3 March.
    assert (
        json.loads(
            stallbook(f"migrate --old-star {odd_dir} {source_arg} {warehouse_arg}")
        )["new_times"]
        == 4
    )
    saved_command = (
        f"saved {warehouse_arg} --filters {odd_dir}/dashboard_filters.parquet"
    )
    assert "$0.00" in stallbook(f"{saved_command} --filter-id 6 --report figures")


def test_user_error_exits_with_one_line_message(stallbook, tmp_path):
    with pytest.raises(
        SystemExit, match="stallbook: no sales history at .* run the load first"
    ):
        stallbook(f"dashboard --warehouse {tmp_path}")


def test_named_query_runs_on_table_directory(stallbook, odd_dir):
    assert "0001-01-01|9999-12-31" in stallbook(
        f"query --name date_bounds --tables {odd_dir}"
    )
