"""Streams: watermark closing and late data, restarts, keyed freshness state."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from quotelake.operators.decode import decode_fx_messages, decode_stock_messages, split_unkeyed
from quotelake.operators.encode import fx_payload
from quotelake.operators.responses import parse_fx_responses, parse_intraday_responses
from quotelake.plans.decoding import unkeyed_stock
from quotelake.plans.polls import IngestOutputs
from quotelake.plans.tables import log_rows, stocks_table
from quotelake.schemas import FX_KEY
from quotelake.sinks.tables import KeyedTable
from quotelake.sources.topics import TopicSource
from quotelake.streaming.jobs import (
    StreamRun,
    late_quotes,
    run_to_end,
    start_on_time,
    start_upsert,
)

D = dt.datetime(2024, 1, 2)
TOPICS = ["USD_and_EUR", "USD_and_RUB"]
# The late-data case, one file per micro-batch; rows as (to_currency, h, m, s, rate).
FILES = [
    [("EUR", 10, 5, 0, 1.25), ("EUR", 10, 0, 0, 1.0), ("EUR", 10, 14, 59, 1.5),
     ("EUR", 10, 15, 0, 2.0), ("RUB", 10, 1, 0, 80.0)],
    [("EUR", 10, 35, 0, 4.0)],
    [("RUB", 10, 2, 0, 100.0)],
    [("RUB", 10, 3, 0, 1.0), ("EUR", 10, 16, 0, 1.0)],
    [("EUR", 10, 45, 0, 8.0)],
]


def _write_fx_files(spark, path, files, start=0):
    seq = sum(len(f) for f in FILES[:start])
    for rows in files:
        data = []
        for to, h, m, s, rate in rows:
            data.append(("USD", to, D.replace(hour=h, minute=m, second=s), rate, seq))
            seq += 1
        df = spark.createDataFrame(data, "f string, t string, time timestamp, rate float, seq long")
        (df.select(F.concat(F.col("f"), F.lit("_and_"), F.col("t")).alias("topic"),
                   F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                   F.col("time").alias("timestamp"), F.lit(0).alias("timestamp_type"),
                   F.lit(None).cast("binary").alias("key"),
                   fx_payload(F.col("f"), F.col("t"), F.col("rate"), F.col("time"))
                   .cast("binary").alias("value"))
         .coalesce(1).write.mode("append").parquet(path))


def _quote_stream(spark, path):
    source = TopicSource(path=path, max_files_per_trigger=1)
    quotes, _ = split_unkeyed(decode_fx_messages(source.read_stream(spark, TOPICS)), FX_KEY)
    return quotes


def _late(spark, scratch):
    """What the stream over the scratch log leaves out as late."""
    run_to_end(start_on_time(_quote_stream(spark, f"{scratch}/log"), f"{scratch}/on_time",
                             StreamRun(f"{scratch}/ck_late")))
    quotes, _ = split_unkeyed(decode_fx_messages(spark.read.parquet(f"{scratch}/log")), FX_KEY)
    return late_quotes(quotes, spark.read.parquet(f"{scratch}/on_time"))


def test_stock_upsert_stream_resumes_after_a_stop(spark, scratch):
    log = f"{scratch}/log"
    rows = [("IBM", 0, i, D + dt.timedelta(minutes=i), 0, None,
             json.dumps({"Timestamp": f"2024-01-02 10:0{i % 2}:00", "Value": float(i),
                         "Volume": i}).encode()) for i in range(6)]
    schema = ("topic string, partition int, offset long, timestamp timestamp, "
              "timestamp_type int, key binary, value binary")
    table = stocks_table(f"{scratch}/stocks")

    def run():
        stream = log_rows(decode_stock_messages(
            TopicSource(path=log, max_files_per_trigger=1).read_stream(spark, ["IBM"])))
        run_to_end(start_upsert(stream, table, unkeyed_stock, f"{scratch}/quarantine", StreamRun(f"{scratch}/ck")))

    spark.createDataFrame(rows[:3], schema).coalesce(1).write.mode("append").parquet(log)
    run()
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.mode("append").parquet(log)
    run()
    got = sorted((r.time.strftime("%H:%M"), r.value, r.volume) for r in table.read(spark).collect())
    assert got == [("10:00", 4.0, 4), ("10:01", 5.0, 5)]


def _snapshot(marker):
    return json.dumps({"Meta Data": {"3. Last Refreshed": marker},
                       "Time Series (5min)": {"2024-01-02 10:00:00": {"4. close": "1",
                                                                      "5. volume": "1"}}})


def _sorted(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_archive_stream_neither_loses_nor_repeats_lines_across_a_restart(spark, scratch):
    from quotelake.sources.archive import parse_archive_lines, read_archive_lines
    from quotelake.streaming.jobs import start_archive

    log = f"{scratch}/log"
    schema = ("topic string, partition int, offset long, timestamp timestamp, "
              "timestamp_type int, key binary, value binary")
    rows = [(sym, 0, i, D, 0, None, json.dumps({"Timestamp": f"2024-01-02 10:{i:02d}:00",
                                                "Value": i * 1.5, "Volume": i}).encode())
            for i in range(8) for sym in ("IBM", "AAPL")]

    def run():
        bars = decode_stock_messages(TopicSource(path=log, max_files_per_trigger=1)
                                     .read_stream(spark, ["IBM", "AAPL"]))
        run_to_end(start_archive(bars, f"{scratch}/archive", StreamRun(f"{scratch}/ck")))

    spark.createDataFrame(rows[:6], schema).coalesce(1).write.mode("append").parquet(log)
    run()
    run()
    spark.createDataFrame(rows[6:], schema).coalesce(1).write.mode("append").parquet(log)
    run()
    got = sorted((r.symbol, r.time.minute, r.value, r.volume)
                 for r in parse_archive_lines(read_archive_lines(spark, f"{scratch}/archive"))
                 .collect())
    assert got == sorted((sym, i, i * 1.5, i) for i in range(8) for sym in ("IBM", "AAPL"))


def test_archive_files_do_not_multiply_with_the_tasks_of_a_batch(spark, scratch):
    from quotelake.streaming.jobs import ARCHIVE_FILES, start_archive

    log = f"{scratch}/log"
    rows = spark.range(0, 800, numPartitions=40).select(
        F.lit("IBM").alias("symbol"), F.timestamp_seconds("id").alias("time"),
        F.col("id").cast("float").alias("value"), F.lit(1).alias("volume"))
    rows.write.parquet(log)
    stream = spark.readStream.schema(rows.schema).parquet(log).repartition(40)
    run_to_end(start_archive(stream, f"{scratch}/archive", StreamRun(f"{scratch}/ck")))
    assert len(list(Path(f"{scratch}/archive/symbol=IBM").glob("*.txt"))) <= ARCHIVE_FILES
    assert spark.read.text(f"{scratch}/archive").count() == 800


def test_service_fails_as_a_whole(spark, scratch, data_root):
    import pytest

    from quotelake.plans.common import FeedTables
    from quotelake.streaming.service import FeedService

    class Broken(KeyedTable):
        def append(self, rows, batch_id):
            raise RuntimeError("statistics table is not writable")

    tables = FeedTables(spark, f"{data_root}/sf0.001")
    service = FeedService(tables, f"{scratch}/svc",
                          TopicSource(path=tables.path("feed_messages")))
    service.stats = Broken(**vars(service.stats))
    service.start()
    with pytest.raises(Exception, match="not writable"):
        service.await_all()
    assert not any(q.isActive for q in service.queries)


def test_file_log_started_from_latest_skips_present_files(spark, scratch):
    from quotelake.streaming.jobs import start_from

    log = f"{scratch}/log"
    schema = ("topic string, partition int, offset long, timestamp timestamp, "
              "timestamp_type int, key binary, value binary")

    def rows(first, n):
        return [("IBM", 0, i, D, 0, None, json.dumps({"Timestamp": f"2024-01-02 10:{i:02d}:00",
                                                      "Value": 1.0, "Volume": i}).encode())
                for i in range(first, first + n)]

    source = TopicSource(path=log, starting_offsets="latest")

    def build(stream, trigger):
        return (decode_stock_messages(stream).writeStream.format("parquet")
                .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
                .trigger(**trigger).start())

    spark.createDataFrame(rows(0, 4), schema).coalesce(1).write.mode("append").parquet(log)
    run_to_end(start_from(source, spark, ["IBM"], build, f"{scratch}/ck", {"availableNow": True}))
    spark.createDataFrame(rows(4, 3), schema).coalesce(1).write.mode("append").parquet(log)
    run_to_end(start_from(source, spark, ["IBM"], build, f"{scratch}/ck", {"availableNow": True}))
    assert sorted(r.volume for r in spark.read.parquet(f"{scratch}/out").collect()) == [4, 5, 6]
