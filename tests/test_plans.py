"""Physical plans: filters reach the scan, few shuffles, no Python on batch paths."""

from quotelake.plans import archive, decoding, polls, stats, tables
from quotelake.sources.archive import read_archive
from quotelake.sources.topics import feed_registry, select_topics
from quotelake.sinks.archive import write_archive


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_read_prunes_to_one_symbol_folder(spark, data_root, scratch):
    bars = decoding.stock_decode(spark, f"{data_root}/sf0.01")
    write_archive(bars, f"{scratch}/archive")
    plan = _plan(read_archive(spark, f"{scratch}/archive", "DXK"))
    assert "PartitionFilters: [isnotnull(symbol" in plan and "= DXK)" in plan


def test_archive_table_read_pushes_the_symbol_filter(spark, data_root):
    plan = _plan(archive.archive_symbol_read(spark, f"{data_root}/sf0.01", "DXK"))
    assert "EqualTo(symbol,DXK)" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(polls.fx_valid(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<poll_id:bigint,from_currency:string,to_currency:string," \
           "polled_at:timestamp,body:string>" in plan
    plan = _plan(stats.fx_stats_batch(spark, f"{data_root}/sf0.01"))
    assert "key:binary" not in plan and "timestamp_type" not in plan


def test_batch_jobs_stay_in_the_jvm(spark, data_root):
    for job in (stats.fx_stats_batch, polls.intraday_ordered, polls.fx_message_encode,
                tables.stock_table_rebuild, decoding.decode_failures):
        plan = _plan(job(spark, f"{data_root}/sf0.01"))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_json_payload_is_parsed_once_per_record(spark, data_root):
    df = decoding.stock_decode(spark, f"{data_root}/sf0.01")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 1


def test_any_number_of_topics_can_be_registered(spark, scratch):
    names = spark.range(25_000).selectExpr("concat('T', id) AS topic", "'stock' AS feed")
    log = spark.createDataFrame([("T24999", 1), ("T25000", 2), ("t1", 3), ("T1", 4)], "topic string, n int")
    kept = select_topics(log, feed_registry(names, "stock"))
    assert sorted(r.n for r in kept.collect()) == [1, 4]
