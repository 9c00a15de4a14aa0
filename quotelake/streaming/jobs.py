"""Starting the feed's streaming queries.

Each ``start_*`` function takes a streaming DataFrame built from the batch
operators and returns a started ``StreamingQuery``.  Sinks are exactly-once:
file sinks through their own log, ``foreachBatch`` sinks by overwriting the
output of the batch id they are given, so a replayed batch rewrites the same
rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.windows import WINDOW_MINUTES, duration, fx_window_stats
from quotelake.sinks.archive import archive_records
from quotelake.session import kept
from quotelake.sinks.tables import BATCH, KeyedTable, path_exists, write_batch_output
from quotelake.sinks.topics import MESSAGE_ORDER, as_log_records, write_kafka

# Event-time delay after which a window is closed and late quotes are dropped.
WATERMARK_MINUTES = 15
# Files that a micro-batch may add to a symbol of the archive: enough tasks for the busiest symbol.
ARCHIVE_FILES = 8


@dataclass
class StreamRun:
    """Checkpoint and trigger of one query.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``;
    the default processes what is available, then stops.  Use
    ``{"processingTime": "1 minute"}`` for a service that keeps running.
    """

    checkpoint: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    name: str | None = None


def _writer(stream: DataFrame, run: StreamRun, mode: str = "append"):
    w = (stream.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint)
         .trigger(**run.trigger))
    return w.queryName(run.name) if run.name else w


def start_file_sink(stream: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append a stream to parquet files (exactly once through the sink's log)."""
    return _writer(stream, run).format("parquet").option("path", path).start()


def start_upsert(decoded: DataFrame, table: KeyedTable, report, quarantine: str,
                 run: StreamRun) -> StreamingQuery:
    """Upsert each micro-batch into ``table``; NULL-key rows go to ``quarantine``.

    ``decoded`` carries the table's write-order columns, so replays and batch
    boundaries change nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as rows:
            write_batch_output(report(rows), quarantine, batch_id)
            table.append(rows, batch_id)

    return _writer(decoded, run).foreachBatch(merge).start()


def fx_stats_stream(quotes: DataFrame, minutes: int = WINDOW_MINUTES,
                    delay_minutes: int = WATERMARK_MINUTES,
                    order: list[str] | None = None) -> DataFrame:
    """Window statistics of a quote stream, emitted once the watermark closes a window.

    The watermark is the latest quote time over all pairs minus the delay;
    quotes for windows it has already closed are dropped from the statistics.
    """
    return fx_window_stats(quotes.withWatermark("time", duration(delay_minutes)), order, minutes)


def start_stats_upsert(stats: DataFrame, table: KeyedTable, run: StreamRun) -> StreamingQuery:
    """Upsert closed windows into the statistics table, keyed by pair and window."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.withColumn("emitted_batch", F.lit(batch_id).cast("long")), batch_id)

    return _writer(stats, run).foreachBatch(merge).start()


def start_archive(bars: DataFrame, root: str, run: StreamRun) -> StreamingQuery:
    """Append a bar stream to the line archive, one text folder per symbol.

    A symbol's lines are dealt to ``ARCHIVE_FILES`` tasks at most, so a
    micro-batch adds no more files than that to its folder, however many tasks
    read the stream.
    """
    lines = archive_records(bars)
    lines = lines.repartition("symbol", F.pmod(F.xxhash64("value"), F.lit(ARCHIVE_FILES)))
    return (_writer(lines, run).format("text").option("path", root)
            .partitionBy("symbol").start())


def start_publish(records: DataFrame, run: StreamRun, path: str | None = None,
                  bootstrap_servers: str | None = None) -> StreamingQuery:
    """Publish a stream of log records to a Kafka cluster, or to a topic store at ``path``.

    The store holds each message once: a repeated micro-batch replaces its own
    output.  Kafka may receive the messages of an interrupted batch again.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        if bootstrap_servers:
            write_kafka(batch, bootstrap_servers)
        else:
            _store_batch(batch, path, batch_id)

    return _writer(records, run).foreachBatch(publish).start()


def publish_batch(messages: DataFrame, headers: list[str], batch_id: int, path: str | None,
                  bootstrap_servers: str | None = None) -> None:
    """Publish one micro-batch's numbered messages, to Kafka or to the topic store at ``path``."""
    if bootstrap_servers:
        write_kafka(messages, bootstrap_servers, order=("seq",))
    else:
        _store_batch(as_log_records(messages, headers=headers), path, batch_id)


def _store_batch(records: DataFrame, path: str, batch_id: int) -> None:
    gathered = records.hint("rebalance", "topic").sortWithinPartitions("topic", *MESSAGE_ORDER)
    write_batch_output(gathered, path, batch_id, ("topic",))


def start_ingest(parsed: DataFrame, ingest: Callable[[DataFrame, int, DataFrame | None], DataFrame],
                 run: StreamRun) -> StreamingQuery:
    """Run a batch ingest on each micro-batch, going on from where the one before stopped.

    ``ingest(batch, batch_id, earlier)`` writes its outputs and returns its
    progress: one row per symbol or topic, which the next micro-batch is given
    as ``earlier`` (None at first).  Progress is kept beside the checkpoint's
    own files, in two folders that take turns: a repeated micro-batch starts
    from the same place, and their number does not grow.
    """
    progress = f"{run.checkpoint}/progress"

    def step(batch: DataFrame, batch_id: int) -> None:
        earlier = batch.sparkSession.read.parquet(f"{progress}/{(batch_id - 1) % 2}") if batch_id else None
        with kept(batch) as rows:
            (ingest(rows, batch_id, earlier).hint("rebalance")
             .write.mode("overwrite").parquet(f"{progress}/{batch_id % 2}"))

    return _writer(parsed, run).foreachBatch(step).start()


def start_on_time(quotes: DataFrame, path: str, run: StreamRun, minutes: int = WINDOW_MINUTES,
                  delay_minutes: int = WATERMARK_MINUTES) -> StreamingQuery:
    """Write the ids of the quotes that reach their window before the watermark closes it.

    Removing repeats per window under the watermark of ``fx_stats_stream``
    drops exactly the quotes that come too late for the statistics.
    """
    ids = ["window", "topic", "partition", "offset"]
    windowed = quotes.withWatermark("time", duration(delay_minutes)).select(
        F.window("time", duration(minutes)).alias("window"), *ids[1:])
    return start_file_sink(windowed.dropDuplicates(ids).select(*ids[1:]), path, run)


def late_quotes(quotes: DataFrame, on_time: DataFrame) -> DataFrame:
    """The quotes that the statistics left out: those whose ids are not among ``on_time``."""
    return quotes.join(on_time, ["topic", "partition", "offset"], "left_anti")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs written by ``write_batch_output``, without the batch column."""
    return spark.read.parquet(path).drop(BATCH)


def start_from(source, spark: SparkSession, topics: list[str] | DataFrame, build, checkpoint: str,
               trigger: dict) -> StreamingQuery:
    """Start ``build(stream, trigger)`` on ``source``, honouring its starting offsets.

    Kafka applies ``startingOffsets`` itself.  A file log started from
    ``latest`` is primed on its first start: the same query runs once over
    the files already present, with every record filtered out, so that the
    checkpoint marks them read; the real query then sees only later files.
    The plan below the filter is unchanged, so stateful queries keep a
    compatible state.
    """
    if source.format == "kafka" or source.starting_offsets != "latest":
        return build(source.read_stream(spark, topics), trigger)
    if not path_exists(spark, f"{checkpoint}/offsets"):
        run_to_end(build(source.read_stream(spark, topics, primed=True), {"availableNow": True}))
    return build(source.read_stream(spark, topics, primed=False), trigger)
