"""Test that large reads and writes use small tasks without modifying the caller's session."""

from __future__ import annotations

import pytest

from tests.compare import row_multiset
from tests.rows import settings, table, make_tick_samples
from tickloom import schema
from tickloom.sources import tasks
from tickloom.sources.ledger import VersionedTable
from tickloom.sources.tables import read_table


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "MOST_BYTES_PER_TASK", 4096)


def test_large_table_is_read_in_small_splits(spark, tmp_path):
    spark.range(20_000, numPartitions=1).write.parquet(f"{tmp_path}/ids")
    original_conf = spark.conf.getAll
    ids_df = read_table(spark, f"{tmp_path}/ids", schema.build_schema(id=schema.COUNT))
    assert ids_df.rdd.getNumPartitions() > 10
    assert ids_df.distinct().count() == ids_df.count() == 20_000
    assert ids_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_size_limited_session_inherits_caller_config(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        session = tasks.build_size_limited_session(spark)
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"


def test_large_batch_commit_writes_all_rows(spark, tmp_path):
    df = spark.range(5000).crossJoin(
        table(spark, make_tick_samples(), schema.SAMPLES).drop("value")
    )
    versioned_table = VersionedTable(spark, str(tmp_path), schema.SAMPLES, "time")
    versioned_table.commit(
        0, df.selectExpr("*", "double(id) AS value"), rebalance=False
    )
    assert row_multiset(versioned_table.read(), "value") == {
        (n,): 6 for n in range(5000)
    }
