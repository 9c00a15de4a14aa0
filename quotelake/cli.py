"""Command-line entry point: ``python -m quotelake <command> [options]``.

Commands run the feed's jobs with explicit sources, sinks and options, under
``spark-submit`` or plain ``python``:

* ``job NAME --tables DIR --output PATH``: any bundled job over a tables folder.
* ``ingest-intraday`` / ``ingest-fx``: raw polls to topic messages and rejects,
  as a batch or (``--stream``) as a checkpointed stream.
* ``upsert``: a topic log (files or Kafka) into a keyed table, with quarantine.
* ``stats``: FX window statistics of a topic log, upserted into a table.
* ``archive``: the decoded stock stream appended to the line archive.
* ``archive-read``: one symbol's archived bars.
* ``relay``: the registered topics republished, as a batch or a stream.
* ``service``: raw stocks, raw FX and statistics together; fails as a whole.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

# Session defaults of the command line; any ``--conf`` overrides them.  Keyed
# stream state goes to RocksDB so that it spills to disk instead of the heap.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _session(args) -> SparkSession:
    builder = SparkSession.builder.appName(f"quotelake-{args.command}")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    for kv in args.conf or []:
        key, _, value = kv.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    from quotelake.session import use_utc

    return use_utc(spark)


def _trigger(args) -> dict:
    if getattr(args, "interval", None):
        return {"processingTime": args.interval}
    return {"availableNow": True}


def _source(args):
    from quotelake.sources.topics import TopicSource

    if args.kafka:
        return TopicSource(format="kafka", bootstrap_servers=args.kafka,
                           starting_offsets=args.starting_offsets,
                           max_offsets_per_trigger=args.max_offsets_per_trigger)
    return TopicSource(path=args.log, starting_offsets=args.starting_offsets,
                       max_files_per_trigger=args.max_files_per_trigger,
                       max_offsets_per_trigger=getattr(args, "max_offsets_per_trigger", None))


def _topics(spark, args, *feeds: str):
    """The topics named on the command line, or the registry's of these feeds."""
    from quotelake import schemas
    from quotelake.sources.topics import feed_registry

    if args.topics:
        return args.topics.split(",")
    return feed_registry(spark.read.schema(schemas.TOPIC_REGISTRY).parquet(args.registry), *feeds)


def find_job(name: str):
    """A bundled job by name."""
    from quotelake.plans import (
        archive,
        decoding,
        fx_reports,
        health,
        live_values,
        polls,
        stats,
        stock_reports,
        streams,
        studies,
        tables,
        topics,
    )

    for module in (topics, decoding, polls, stats, tables, archive, streams, studies, health, fx_reports,
                   stock_reports, live_values):
        job = getattr(module, name, None)
        if callable(job) and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"unknown job {name}")


def cmd_job(spark, args) -> None:
    df = find_job(args.name)(spark, args.tables)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def cmd_ingest(spark, args, feed: str) -> None:
    from quotelake.plans import polls, streams
    from quotelake.sources.polls import read_fx_polls, read_intraday_polls
    from quotelake.streaming.jobs import StreamRun, run_to_end

    out = polls.IngestOutputs(topics=args.topics_out, rejects=args.rejects_out, kafka=args.kafka_out)
    read = read_intraday_polls if feed == "stock" else read_fx_polls
    if args.stream:
        start = streams.start_intraday_ingest if feed == "stock" else streams.start_fx_ingest
        arriving = read(spark, args.polls, stream=True, max_files_per_trigger=args.max_files_per_trigger)
        run_to_end(start(arriving, out, StreamRun(args.checkpoint, _trigger(args))))
    else:
        (polls.publish_intraday if feed == "stock" else polls.publish_fx)(read(spark, args.polls), out)


def cmd_upsert(spark, args) -> None:
    from quotelake.operators.decode import decode_fx_messages, decode_stock_messages
    from quotelake.plans.decoding import unkeyed_fx, unkeyed_stock
    from quotelake.plans.tables import currencies_table, log_rows, stocks_table, stored_rows
    from quotelake.schemas import CURRENCIES, STOCKS
    from quotelake.streaming.jobs import StreamRun, run_to_end, start_from, start_upsert

    stock = args.feed == "stock"
    table = (stocks_table if stock else currencies_table)(args.table)
    if args.stored:
        table.seed(stored_rows(spark.read.schema(STOCKS if stock else CURRENCIES).parquet(args.stored)))

    def build(log, trigger):
        decoded = log_rows((decode_stock_messages if stock else decode_fx_messages)(log))
        return start_upsert(decoded, table, unkeyed_stock if stock else unkeyed_fx, args.quarantine,
                            StreamRun(args.checkpoint, trigger))

    run_to_end(start_from(_source(args), spark, _topics(spark, args, args.feed), build,
                          args.checkpoint, _trigger(args)))


def cmd_stats(spark, args) -> None:
    from quotelake.operators.decode import decode_fx_messages, split_unkeyed
    from quotelake.plans.streams import stats_table
    from quotelake.schemas import FX_KEY
    from quotelake.streaming.jobs import (
        StreamRun,
        fx_stats_stream,
        run_to_end,
        start_from,
        start_stats_upsert,
    )

    def build(log, trigger):
        quotes, _ = split_unkeyed(decode_fx_messages(log), FX_KEY)
        stats = fx_stats_stream(quotes, minutes=args.window_minutes,
                                delay_minutes=args.delay_minutes)
        return start_stats_upsert(stats, stats_table(args.table), StreamRun(args.checkpoint, trigger))

    run_to_end(start_from(_source(args), spark, _topics(spark, args, "fx"), build,
                          args.checkpoint, _trigger(args)))


def cmd_archive(spark, args) -> None:
    from quotelake.operators.decode import decode_stock_messages
    from quotelake.streaming.jobs import StreamRun, run_to_end, start_archive, start_from

    def build(log, trigger):
        return start_archive(decode_stock_messages(log), args.root,
                             StreamRun(args.checkpoint, trigger))

    run_to_end(start_from(_source(args), spark, _topics(spark, args, "stock"), build,
                          args.checkpoint, _trigger(args)))


def cmd_archive_read(spark, args) -> None:
    from quotelake.sources.archive import read_archive

    df = read_archive(spark, args.root, args.symbol)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def cmd_relay(spark, args) -> None:
    from quotelake.plans.topics import relay_records
    from quotelake.sinks.topics import write_kafka, write_topic_store
    from quotelake.streaming.jobs import StreamRun, run_to_end, start_from, start_publish

    subscribed = _topics(spark, args)
    if args.stream:
        def build(log, trigger):
            return start_publish(relay_records(log), StreamRun(args.checkpoint, trigger), args.out, args.kafka_out)

        run_to_end(start_from(_source(args), spark, subscribed, build, args.checkpoint, _trigger(args)))
        return
    records = relay_records(_source(args).read(spark, subscribed))
    if args.kafka_out:
        write_kafka(records, args.kafka_out)
    else:
        write_topic_store(records, args.out)


def cmd_service(spark, args) -> None:
    from quotelake import schemas
    from quotelake.plans.common import FX_FEED, STOCK_FEED, FeedTables
    from quotelake.sources.topics import feed_registry, select_topics
    from quotelake.streaming.service import FeedService

    tables = FeedTables(spark, args.tables)
    registry = (spark.read.schema(schemas.TOPIC_REGISTRY).parquet(args.registry) if args.registry
                else tables.registry())
    if args.topics:
        registry = select_topics(registry, args.topics.split(","))
    service = FeedService(tables, args.root, _source(args), _trigger(args),
                          (feed_registry(registry, STOCK_FEED), feed_registry(registry, FX_FEED)))
    service.start()
    service.await_all()


def _log_options(p) -> None:
    p.add_argument("--log", help="folder of topic-log parquet files")
    p.add_argument("--kafka", help="Kafka bootstrap servers; read the broker instead of files")
    p.add_argument("--registry", help="topic registry parquet (feed_topics)")
    p.add_argument("--topics", help="comma-separated topics, instead of the registry")
    p.add_argument("--starting-offsets", default="earliest",
                   help="earliest, latest or a JSON offset map; the stream of a file log skips the "
                        "files present when it first starts from latest")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--max-offsets-per-trigger", type=int, default=None,
                   help="bound a Kafka micro-batch")
    p.add_argument("--checkpoint", help="checkpoint folder of the query")
    p.add_argument("--interval", help="processing-time trigger, e.g. '1 minute'; default: run "
                                      "what is available, then stop")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="quotelake", description=__doc__.split("\n")[0])
    ap.add_argument("--conf", action="append", help="Spark setting key=value (repeatable)")
    ap.add_argument("--checkpoint-dir", help="shared folder for staged data (spark.checkpoint.dir)")
    sub = ap.add_subparsers(dest="command", required=True)

    p = sub.add_parser("job", help="run a bundled job over a tables folder")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--output")
    p.add_argument("--show", type=int, default=20)

    for name, feed in (("ingest-intraday", "stock"), ("ingest-fx", "fx")):
        p = sub.add_parser(name, help=f"raw {feed} polls to topic messages")
        p.add_argument("--polls", required=True)
        p.add_argument("--topics-out", help="topic store folder")
        p.add_argument("--kafka-out", help="Kafka bootstrap servers to publish to instead")
        p.add_argument("--rejects-out", required=True)
        p.add_argument("--stream", action="store_true")
        p.add_argument("--checkpoint")
        p.add_argument("--max-files-per-trigger", type=int, default=None)
        p.add_argument("--interval")
        p.set_defaults(feed=feed)

    p = sub.add_parser("upsert", help="stream a topic log into a keyed table")
    p.add_argument("--feed", choices=["stock", "fx"], required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--stored", help="stored table to start from (parquet)")
    p.add_argument("--quarantine", required=True)
    _log_options(p)

    p = sub.add_parser("stats", help="FX window statistics of a topic log")
    p.add_argument("--table", required=True)
    p.add_argument("--window-minutes", type=int, default=15)
    p.add_argument("--delay-minutes", type=int, default=15)
    _log_options(p)

    p = sub.add_parser("archive", help="append the stock stream to the line archive")
    p.add_argument("--root", required=True)
    _log_options(p)

    p = sub.add_parser("archive-read", help="read one symbol's archived bars")
    p.add_argument("--root", required=True)
    p.add_argument("--symbol", required=True)
    p.add_argument("--output")
    p.add_argument("--show", type=int, default=20)

    p = sub.add_parser("relay", help="republish the registered topics, keyed by topic")
    p.add_argument("--out", help="topic store folder")
    p.add_argument("--kafka-out", help="Kafka bootstrap servers to publish to")
    p.add_argument("--stream", action="store_true", help="as a checkpointed stream")
    _log_options(p)

    p = sub.add_parser("service", help="raw stocks, raw FX and statistics together")
    p.add_argument("--tables", required=True, help="folder with stored_bars and stored_rates")
    p.add_argument("--root", required=True, help="folder for the tables and checkpoints")
    _log_options(p)
    p.set_defaults(checkpoint=None)
    return ap


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = _session(args)
    commands = {"job": cmd_job, "upsert": cmd_upsert, "stats": cmd_stats,
                "archive": cmd_archive, "archive-read": cmd_archive_read,
                "relay": cmd_relay, "service": cmd_service}
    if args.command in ("ingest-intraday", "ingest-fx"):
        cmd_ingest(spark, args, args.feed)
    else:
        commands[args.command](spark, args)


if __name__ == "__main__":
    main()
