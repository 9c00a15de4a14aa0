"""The command line runs jobs with explicit sources and sinks."""

import json

import pyarrow.parquet as pq
import pytest

from quotelake.cli import main, parser
from quotelake.plans.decoding import fx_decode, stock_decode, unkeyed_messages
from quotelake.plans.oracles import ORACLES
from quotelake.plans.stats import fx_stats_batch
from quotelake.plans.tables import currencies_table, fx_upsert_merge


def test_parser_knows_every_command():
    sub = parser()._subparsers._group_actions[0].choices
    assert set(sub) == {"job", "ingest-intraday", "ingest-fx", "upsert", "stats", "archive",
                        "archive-read", "relay", "service"}


def test_job_command_writes_its_output(spark, data_root, scratch):
    main(["job", "fx_stats_batch", "--tables", f"{data_root}/sf0.001", "--output", f"{scratch}/out"])
    assert pq.read_table(f"{scratch}/out").num_rows > 0


def test_batch_ingest_and_upsert_commands(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    main(["ingest-fx", "--polls", f"{tables}/fx_polls.parquet", "--topics-out", f"{scratch}/topics",
          "--rejects-out", f"{scratch}/rejects"])
    assert pq.read_table(f"{scratch}/topics").num_rows > 0
    main(["upsert", "--feed", "fx", "--table", f"{scratch}/currencies",
          "--stored", f"{tables}/stored_rates.parquet", "--quarantine", f"{scratch}/q",
          "--log", f"{tables}/feed_messages.parquet", "--registry", f"{tables}/feed_topics.parquet",
          "--checkpoint", f"{scratch}/ck"])
    written = currencies_table(f"{scratch}/currencies").read(spark)
    expected = fx_upsert_merge(spark, tables)
    assert written.select(expected.columns).exceptAll(expected).isEmpty()
    assert written.count() == expected.count() > 0


def test_streamed_ingest_command_publishes_what_the_batch_command_does(spark, data_root, scratch):
    polls = ["--polls", f"{data_root}/sf0.001/fx_polls.parquet"]
    main(["ingest-fx", *polls, "--topics-out", f"{scratch}/batch", "--rejects-out", f"{scratch}/batch-rejects"])
    main(["ingest-fx", *polls, "--topics-out", f"{scratch}/stream", "--rejects-out", f"{scratch}/stream-rejects",
          "--stream", "--checkpoint", f"{scratch}/ck"])
    for columns, kind in ((("topic", "offset", "poll_id"), ""), (("poll_id", "reason"), "-rejects")):
        batch, stream = (spark.read.parquet(f"{scratch}/{way}{kind}").select(*columns) for way in ("batch", "stream"))
        assert batch.count() == stream.count() > 0
        assert batch.exceptAll(stream).isEmpty()


def _log(tables):
    return ["--log", f"{tables}/feed_messages.parquet", "--registry", f"{tables}/feed_topics.parquet"]


def test_upsert_keeps_refused_rows_in_its_quarantine(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    main(["upsert", "--feed", "stock", "--table", f"{scratch}/stocks", "--quarantine", f"{scratch}/q", *_log(tables),
          "--checkpoint", f"{scratch}/ck"])
    refused = spark.read.parquet(f"{scratch}/q").drop("batch")
    expected = unkeyed_messages(spark, tables).where("feed = 'stock'").select(refused.columns)
    assert refused.count() == expected.count() > 0
    assert refused.exceptAll(expected).isEmpty()


def test_archive_commands_write_and_read_one_symbol(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    main(["archive", "--root", f"{scratch}/archive", *_log(tables), "--checkpoint", f"{scratch}/ck"])
    bars = stock_decode(spark, tables)
    symbol = bars.first().symbol
    main(["archive-read", "--root", f"{scratch}/archive", "--symbol", symbol, "--output", f"{scratch}/one"])
    assert pq.read_table(f"{scratch}/one").num_rows == bars.where(bars.symbol == symbol).count() > 0


def test_relay_honours_start_offsets_and_streams(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    main(["relay", "--out", f"{scratch}/all", *_log(tables)])
    relayed = spark.read.parquet(f"{scratch}/all")
    topic, partition, offset = relayed.select("topic", "partition", "offset").orderBy("offset", ascending=False).first()
    main(["relay", "--out", f"{scratch}/from", *_log(tables),
          "--starting-offsets", json.dumps({topic: {str(partition): offset}})])
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/from").select("topic", "offset").collect()} == {(topic, offset)}
    main(["relay", "--out", f"{scratch}/stream", *_log(tables), "--stream", "--checkpoint", f"{scratch}/ck"])
    assert spark.read.parquet(f"{scratch}/stream").count() == relayed.count() > 0


def test_service_command_follows_the_topics_named(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    topic = fx_decode(spark, tables).where("time IS NOT NULL").first().topic
    main(["service", "--tables", tables, "--root", f"{scratch}/svc", "--topics", topic, *_log(tables)])
    followed = spark.read.parquet(f"{scratch}/svc/currencies").where("batch >= 0")
    assert followed.count() > 0
    assert spark.read.parquet(f"{scratch}/svc/stocks").where("batch >= 0").count() == 0
