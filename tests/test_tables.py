"""Keyed tables: last write wins, replays and stopped writes change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.plans.tables import log_rows, stocks_table, stored_rows

D1 = dt.datetime(2024, 1, 2, 10, 0)
D2 = dt.datetime(2024, 1, 3, 10, 0)
STOCKS = "symbol string, time timestamp, value float, volume int"
LOG = STOCKS + ", partition int, offset long, timestamp timestamp"


def _table_rows(spark, table):
    return sorted(tuple(r) for r in table.read(spark).select("symbol", "time", "value", "volume")
                  .collect())


def test_revised_bar_replaces_stored_row_and_replay_changes_nothing(spark, scratch):
    table = stocks_table(f"{scratch}/stocks")
    stored = spark.createDataFrame([("IBM", D1, 140.25, 100), ("IBM", D2, 1.0, 1)], STOCKS)
    table.seed(stored_rows(stored))
    batch = log_rows(spark.createDataFrame([
        ("IBM", D1, 140.0, 90, 0, 5, D1), ("IBM", D1, 140.5, None, 0, 7, D1),
        ("IBM", D1, 141.0, 95, 0, 6, D1)], LOG))
    table.append(batch, 0)
    after = _table_rows(spark, table)
    assert after == [("IBM", D1, 140.5, None), ("IBM", D2, 1.0, 1)]
    for batch_id in (0, 1):
        table.append(batch, batch_id)
        assert _table_rows(spark, table) == after


def test_older_batch_replayed_late_cannot_undo_a_newer_write(spark, scratch):
    table = stocks_table(f"{scratch}/stocks")
    new = log_rows(spark.createDataFrame([("IBM", D1, 2.0, 2, 0, 9, D1)], LOG))
    old = log_rows(spark.createDataFrame([("IBM", D1, 1.0, 1, 0, 3, D1)], LOG))
    table.append(new, 0)
    table.append(old, 1)
    assert _table_rows(spark, table) == [("IBM", D1, 2.0, 2)]


def test_null_key_rows_are_not_stored(spark, scratch):
    table = stocks_table(f"{scratch}/stocks")
    table.append(log_rows(spark.createDataFrame(
        [("IBM", None, 1.0, 1, 0, 1, D1), ("IBM", D1, 2.0, 2, 0, 2, D1)], LOG)), 0)
    assert _table_rows(spark, table) == [("IBM", D1, 2.0, 2)]


def test_stopped_write_leaves_no_rows_and_can_be_repeated(spark, scratch):
    table = stocks_table(f"{scratch}/stocks")
    table.seed(stored_rows(spark.createDataFrame([("IBM", D1, 1.0, 1), ("IBM", D2, 1.0, 1)], STOCKS)))
    batch = log_rows(spark.createDataFrame([("IBM", D1, 2.0, 2, 0, 1, D1)], LOG))
    # Made-up failure: the last of several tasks stops the write.
    broken = batch.unionByName(batch.withColumn("volume", F.raise_error(F.lit("stopped")).cast("int")))
    with pytest.raises(Exception, match="stopped"):
        table.append(broken, 0)
    assert _table_rows(spark, table) == [("IBM", D1, 1.0, 1), ("IBM", D2, 1.0, 1)]
    table.append(batch, 0)
    assert _table_rows(spark, table) == [("IBM", D1, 2.0, 2), ("IBM", D2, 1.0, 1)]


def test_a_table_is_seeded_once(spark, scratch):
    table = stocks_table(f"{scratch}/stocks")
    assert _table_rows(spark, table) == []
    table.seed(stored_rows(spark.createDataFrame([("IBM", D1, 1.0, 1)], STOCKS)))
    table.seed(stored_rows(spark.createDataFrame([("IBM", D1, 5.0, 5)], STOCKS)))
    assert _table_rows(spark, table) == [("IBM", D1, 1.0, 1)]


def test_key_filters_reach_the_files(spark, scratch):
    table = stocks_table(f"{scratch}/stocks")
    table.seed(stored_rows(spark.createDataFrame([("IBM", D1, 1.0, 1)], STOCKS)))
    one = table.read(spark).where(F.col("symbol") == "IBM")
    assert "EqualTo(symbol,IBM)" in one._jdf.queryExecution().toString()
