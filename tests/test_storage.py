"""Tests for atomic table commits and scratch data on shared storage."""

from datetime import date
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stallbook.schemas import DATE, LONG, schema_of
from stallbook.storage import scratch
from stallbook.storage.journal import ConcurrentWriteError, Journal
from stallbook.storage.table import MissingTableError, Table
from tests.support import Crash, crash_before_commit, create_df, rows, values

VISITS_SCHEMA = schema_of(id=LONG, day=DATE)


def visits(spark, *records):
    return create_df(
        spark,
        VISITS_SCHEMA,
        [(visit_id, date(2024, 3, day)) for visit_id, day in records],
    )


@pytest.fixture
def table(spark, tmp_path):
    visits_table = Table(spark, f"{tmp_path}/the visits", VISITS_SCHEMA, "day").create()
    visits_table.snapshot().commit(visits(spark, (1, 1), (2, 2)), notes={"seen": 2})
    return visits_table


def test_missing_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="run its load first"):
        Table(spark, str(tmp_path), VISITS_SCHEMA).read()


def test_create_is_idempotent(table):
    assert values(table.create().read(), "id") == [1, 2]
    assert table.read().schema == VISITS_SCHEMA


def test_partition_overwrite_preserves_other_partitions_and_snapshots(spark, table):
    old_snapshot = table.snapshot()
    old_snapshot.commit(
        visits(spark, (3, 2)), replacing=old_snapshot.folders_of(["2024-03-02"])
    )
    assert values(table.read(), "id") == [1, 3]
    assert values(table.snapshot().read(["2024-03-02"]), "id") == [3]
    assert values(old_snapshot.read(), "id") == [1, 2]
    assert table.snapshot().notes == {"seen": 2}
    assert [Path(path).name for path in table.unused_paths()] == ["day=2024-03-02"]


def test_failed_write_leaves_table_unchanged(spark, table):
    snapshot = table.snapshot()
    with crash_before_commit("visits"), pytest.raises(Crash):
        snapshot.commit(
            visits(spark, (3, 3)), replacing=snapshot.folders, notes={"seen": 3}
        )
    assert table.snapshot() == snapshot
    assert [Path(path).name for path in table.unused_paths()] == ["day=2024-03-03"]


def test_concurrent_write_is_rejected(spark, table):
    first, second = table.snapshot(), table.snapshot()
    first.commit(visits(spark, (3, 3)))
    with pytest.raises(ConcurrentWriteError):
        second.commit(visits(spark, (4, 3)))
    assert values(table.read(), "id") == [1, 2, 3]


def test_journal_returns_latest_entry_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "log"))
    for entry_number in range(1, 19):
        assert journal.last_number() == entry_number - 1
        journal.add(entry_number, {"id": entry_number})
    assert values(journal.read(schema_of(id=LONG)), "id") == list(range(1, 19))


def test_checkpoint_is_materialized_once_on_shared_storage(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    random_token = expr("reflect('java.util.UUID', 'randomUUID')").alias("token")
    checkpointed_df, stats = scratch.checkpoint_with_stats(
        spark.range(20).select(random_token), highest=F.max("token")
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert rows(checkpointed_df, "token") == rows(checkpointed_df, "token")
    assert (stats.size, stats.highest) == (20, values(checkpointed_df, "token")[-1])
    assert str(checkpoint_dir) in scratch.create_scratch_folder(spark, "anything")


def test_stats_are_recomputed_when_observation_times_out(spark, monkeypatch):
    test_finished = Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: test_finished.wait()))
    _, stats = scratch.checkpoint_with_stats(spark.range(5), total=F.sum("id"))
    test_finished.set()
    assert (stats.size, stats.total) == (5, 10)


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)

    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    scratch.get_scratch_root(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
