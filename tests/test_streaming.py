"""Tests for exactly-once stream processing across restarts and micro-batch replays."""

import inspect
import itertools
import os
from datetime import date, datetime, timedelta
from functools import partial
from threading import Event
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stallbook.maintenance import compaction
from stallbook.plans.cycle import EltCycle
from stallbook.plans.ledger import open_ledger
from stallbook.plans.load import load
from stallbook.plans.warehouse import Warehouse
from stallbook.schemas import FEED, TRANSACTIONS
from stallbook.sources.staging_csv import HEADER, read_staged
from stallbook.streaming import live, loads
from stallbook.streaming.queries import stream_star_load
from stallbook.streaming.sinks import (
    MERGE_SPANS,
    TRIGGER_AVAILABLE_NOW,
    read_parquet_stream,
    start_foreach_batch,
)
from stallbook.streaming.staging_ingest import StagingIngest, read_staging_stream
from tests import market
from tests.support import (
    Crash,
    arrow_table,
    query_with_views,
    log,
    money,
    rows,
    sale,
    sales,
    values,
    vendors,
)

MARCH_1 = date(2024, 3, 1)


def at(time_of_day):
    return f"2024-03-01T{time_of_day}"


def time(time_of_day):
    return datetime.fromisoformat(at(time_of_day))


def remove_last_commit(checkpoint):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver_twice(spark, tmp_path):
    """Return a helper that lands rows, runs the stream, then restarts it to replay the batch."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    file_numbers = itertools.count()

    def run_and_replay(start, *new_rows, schema=TRANSACTIONS):
        pq.write_table(
            arrow_table(schema, new_rows), landing_dir / f"{next(file_numbers)}.parquet"
        )
        stream = read_parquet_stream(spark, str(landing_dir), schema)
        start(stream, trigger=TRIGGER_AVAILABLE_NOW).awaitTermination()
        remove_last_commit(tmp_path / "checkpoint")
        start(stream, trigger=TRIGGER_AVAILABLE_NOW).awaitTermination()

    return run_and_replay


def test_staging_writes_out_of_order_ids_exactly_once(spark, tmp_path, deliver_twice):
    def start(stream, trigger):
        return loads.start_staging(
            stream, f"{tmp_path}/csv", f"{tmp_path}/checkpoint", trigger
        )

    deliver_twice(start, sale(5), sale(-1, 'a,"b"\n'))
    deliver_twice(start, sale(2))
    assert rows(read_staged(spark, f"{tmp_path}/csv")) == [
        sale(-1, 'a,"b"\n'),
        sale(2),
        sale(5),
    ]


def test_star_load_is_idempotent_on_replay(spark, tmp_path, deliver_twice, first_load):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def start(stream, trigger):
        catalogs = market.first_catalogs(spark)
        checkpoint = f"{tmp_path}/checkpoint"
        return loads.start_star_load(
            stream, warehouse, lambda: catalogs, checkpoint, trigger
        )

    deliver_twice(start, *market.FIRST_BATCH)
    assert market.collect_warehouse_rows(warehouse) == market.collect_warehouse_rows(
        Warehouse(spark, first_load)
    )


def test_ledger_deduplicates_redeliveries_regardless_of_age(
    spark, tmp_path, deliver_twice
):
    ledger = open_ledger(spark, f"{tmp_path}/ledger")

    def start(stream, trigger):
        return loads.start_ledger(stream, ledger, f"{tmp_path}/checkpoint", trigger)

    deliver_twice(start, (1, 1, time("12:00:01"), *sale(7)), schema=FEED)
    years_later = datetime(2030, 1, 1)
    deliver_twice(
        start, (2, 2, years_later, *sale(7)), (3, 2, years_later, *sale(6)), schema=FEED
    )
    assert rows(ledger.read(), "transaction_id", "delivery_id") == [(6, 3), (7, 1)]


@pytest.mark.parametrize("kind", ["parquet", "text"])
def test_backdated_file_is_read_exactly_once(spark, tmp_path, kind):
    landing_dir = tmp_path / "landing"
    processed_rows = []
    landing_dir.mkdir()
    for index, age in enumerate([timedelta(0), timedelta(days=365)]):
        file = landing_dir / f"{index}"
        mtime = (datetime.now() - age).timestamp()
        if kind == "parquet":
            pq.write_table(arrow_table(TRANSACTIONS, [sale(index)]), file)
            stream = read_parquet_stream(spark, str(landing_dir), TRANSACTIONS).select(
                "transaction_id"
            )
        else:
            file.write_text(f"{index}\n")
            stream = read_staging_stream(spark, str(landing_dir)).selectExpr(
                "int(raw_line)"
            )
        os.utime(file, (mtime, mtime))
        start_foreach_batch(
            stream,
            lambda batch_df, _: processed_rows.extend(rows(batch_df)),
            f"{tmp_path}/checkpoint",
            TRIGGER_AVAILABLE_NOW,
        ).awaitTermination()
    assert processed_rows == [(0,), (1,)]


def test_replayed_batch_is_logged_as_one_cycle(spark, tmp_path, deliver_twice):
    cycle = EltCycle(spark, str(tmp_path), retry_delay=timedelta(0))

    def start(stream, trigger):
        catalogs = market.first_catalogs(spark)
        checkpoint = f"{tmp_path}/checkpoint"
        return loads.start_cycles(
            stream, cycle, lambda _: catalogs, checkpoint, trigger
        )

    deliver_twice(start, *market.FIRST_BATCH)
    assert rows(cycle.log(), "cycle_no", "rejected_rows", "fact_rows") == [(1, 2, 6)]


def make_stream_starter(warehouse, checkpoint):
    def start(stream, trigger):
        return loads.start_star_load(
            stream, warehouse, tuple, str(checkpoint), trigger, retry_delay=timedelta(0)
        )

    return start


def test_periodic_compaction_bounds_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "COMMITS_BETWEEN_COMPACTIONS", 3)
    log(spark, *map(sale, range(7))).write.save(
        f"{tmp_path}/landing", maxRecordsPerFile=1
    )
    reader = spark.readStream.schema(TRANSACTIONS).option("maxFilesPerTrigger", 1)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    start = make_stream_starter(warehouse, tmp_path / "checkpoint")
    start(
        reader.parquet(f"{tmp_path}/landing"), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()

    for table in (warehouse.fact_sales, warehouse.loaded_ids):
        versions = range(1, table.snapshot().version + 1)
        assert max(len(table.snapshot(version).folders) for version in versions) == 4
        assert values(table.read(), "transaction_id") == list(range(7))


def test_stream_retries_load_after_concurrent_compaction(
    spark, tmp_path, warehouse, deliver_twice, monkeypatch
):
    def compact_during_load(table_name):
        if table_name == "dim_time":
            compaction.compact(warehouse.fact_sales)

    load(warehouse, log(spark, sale(20)))
    mock_load = Mock(side_effect=partial(load, on_written=compact_during_load))
    monkeypatch.setattr(loads, "load", mock_load)
    deliver_twice(make_stream_starter(warehouse, tmp_path / "checkpoint"), sale(21))
    assert mock_load.call_count == 3
    assert values(warehouse.fact_sales.read(), "transaction_id")[-3:] == [7, 20, 21]


def test_default_trigger_interval_and_retry_delay():
    def get_default(job, param_name):
        return inspect.signature(job).parameters[param_name].default

    for job in (loads.start_star_load, loads.start_cycles, loads.start_polling):
        assert get_default(job, "trigger") == {"processingTime": "1 minute"}
    for job in (loads.start_star_load, EltCycle):
        assert get_default(job, "retry_delay") == timedelta(minutes=2)


def test_polling_continues_after_failed_run(spark):
    failures, succeeded = [Crash()], Event()

    def job():
        if failures:
            raise failures.pop()
        succeeded.set()

    query = loads.start_polling(spark, job, {"processingTime": "1 second"})
    try:
        assert succeeded.wait(timeout=60)
    finally:
        query.stop()


def test_polling_propagates_failure_with_available_now_trigger(spark):
    query = loads.start_polling(spark, Mock(side_effect=Crash), TRIGGER_AVAILABLE_NOW)
    with pytest.raises(StreamingQueryException, match="Crash"):
        query.awaitTermination()


def test_daily_kpis_count_distinct_vendors_across_batches(
    spark, tmp_path, deliver_twice
):
    daily_kpis = live.DailyKpis(spark, str(tmp_path), state_partitions=2)
    deliver_twice(
        daily_kpis.start, sale(1, amount=4), sale(2, vendor=None, amount=None)
    )
    assert rows(daily_kpis.read()) == [(MARCH_1, money(4), 2, 4.0, 1)]
    deliver_twice(daily_kpis.start, sale(3, amount=1), sale(4, vendor=2, amount=1))
    assert rows(daily_kpis.read()) == [(MARCH_1, money(6), 4, 2.0, 2)]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get(live.SHUFFLE_PARTITIONS) == "4"


def test_refund_removes_top_vendor_from_leaderboard(spark, tmp_path, deliver_twice):
    leaderboard = live.Leaderboard(
        spark, str(tmp_path), lambda: vendors(spark, "A", "B"), size=1
    )
    deliver_twice(
        leaderboard.start,
        sale(1, amount=9),
        sale(2, vendor=2),
        sale(3, vendor=9, amount=99),
    )
    assert rows(leaderboard.read()) == [(MARCH_1, 1, 1, "A", money(9))]
    deliver_twice(leaderboard.start, sale(4, amount=-8))
    assert rows(leaderboard.read()) == [(MARCH_1, 1, 2, "B", money(2.5))]


def test_leaderboard_reranks_after_new_sales_and_catalog_updates(spark, tmp_path):
    vendor_names = ["A", "B"]
    leaderboard = live.Leaderboard(
        spark, str(tmp_path), lambda: vendors(spark, *vendor_names), size=1
    )

    def add_batch_and_get_leader(batch_id, *vendor_amounts):
        transactions = (
            sale(0, vendor=vendor, amount=amount) for vendor, amount in vendor_amounts
        )
        leaderboard.add(leaderboard.prepare(sales(spark, *transactions)), batch_id)
        return rows(leaderboard.read(), "vendor_name", "revenue")

    assert add_batch_and_get_leader(0, (1, 9), (2, 5), (3, 99)) == [("A", 9)]
    assert add_batch_and_get_leader(1, (2, 5)) == [("B", 10)]
    vendor_names.append("C")
    assert add_batch_and_get_leader(2, (1, 0)) == [("C", 99)]


def test_late_sale_merges_two_sessions(spark, tmp_path, deliver_twice):
    sessions = live.TradingSessions(spark, str(tmp_path))
    sale_times = ["09:00:00", "11:00:00", "12:00:00.000001"]
    deliver_twice(
        sessions.start,
        *(sale(n, at(sale_time)) for n, sale_time in enumerate(sale_times)),
    )
    assert values(sessions.read(), "session_start") == [
        time(sale_time) for sale_time in sale_times
    ]
    deliver_twice(sessions.start, sale(9, at("10:00:00")))
    assert rows(sessions.read()) == [
        (1, time(sale_times[0]), time(sale_times[1]), 3, money(7.5)),
        (1, time(sale_times[2]), time(sale_times[2]), 1, money(2.5)),
    ]


def test_batches_are_compacted_at_merge_threshold(spark, tmp_path):
    demand = live.ProductDemand(spark, str(tmp_path))
    num_batches = MERGE_SPANS[0] + 1
    for batch_id in [*range(num_batches), num_batches - 1]:
        demand.add(
            demand.prepare(sales(spark, sale(batch_id, at("12:30:00")))), batch_id
        )
    assert len(demand.half_hours.snapshot().folders) == 2
    assert rows(demand.read(), "window_start", "total_transactions") == [
        (time("12:00:00"), num_batches),
        (time("12:30:00"), num_batches),
    ]


def test_tiered_compaction_merges_lower_tier_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stallbook.streaming.sinks.MERGE_SPANS", (2, 4))
    leaderboard = live.Leaderboard(spark, str(tmp_path), lambda: vendors(spark, "A"))
    folder_counts = []
    for batch_id in range(6):
        leaderboard.add(
            leaderboard.prepare(sales(spark, sale(batch_id, amount=1))), batch_id
        )
        folder_counts.append(len(leaderboard.totals.snapshot().folders))
    assert folder_counts == [1, 1, 2, 1, 2, 2]
    assert values(leaderboard.read(), "revenue") == [money(6)]


def test_staging_files_are_ingested_incrementally(spark, tmp_path):
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    ingest = StagingIngest(spark, str(tmp_path))
    # Synthetic files, one of which has a truncated line.
    batches = [
        {"a.csv": f"{HEADER}\r\n1,{at('12:00:00')},,1,1,2.5\r\n2,20", "empty.csv": ""},
        {"b.csv": f"1,{at('12:00:00.000')},,1,1,2.50\n\n1,{at('12:00:00')},,1,1,3\n"},
    ]
    for batch in batches:
        for name, text in batch.items():
            (staging_dir / name).write_bytes(text.encode())
        ingest.start(
            read_staging_stream(spark, str(staging_dir)), TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
        remove_last_commit(tmp_path / "checkpoint")

    assert values(ingest.records.read(), "amount") == [money(2.5), money(3)]
    [(file_name, raw_line)] = rows(ingest.bad_lines.read())
    assert file_name.endswith("/a.csv")
    assert raw_line == "2,20"


def test_stream_star_load_includes_all_sales_with_contiguous_keys(spark, on_all_inputs):
    expected_sql = """
        SELECT transaction_id, sale_time, vendor_id, product_id, quantity, amount,
            vendor_name, product_name
        FROM sales LEFT JOIN pos_vendors USING (vendor_id) LEFT JOIN pos_products USING (product_id)
        ORDER BY transaction_id
    """

    def check(data_dir):
        facts = stream_star_load(spark, data_dir)
        assert rows(facts.drop("sale_id", "time_id")) == query_with_views(
            data_dir, expected_sql
        )
        keys = rows(facts, "sale_id", "time_id", "sale_time")
        times = sorted({key[1:] for key in keys})
        assert [key[0] for key in keys] == list(range(1, len(keys) + 1))
        assert [time_id for time_id, _ in times] == list(range(1, len(times) + 1))
        assert len({sale_time for _, sale_time in times}) == len(times)

    on_all_inputs(check)
