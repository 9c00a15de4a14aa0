"""Reading topics: the registry decides the subscription, the log holds the records.

Two transports share one shape ``(topic, partition, offset, timestamp, key,
value)``: a Kafka broker, and files with the same columns (a landed copy of the
log, used for replays and tests).  Either can be read as a batch or a stream.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import TOPIC_LOG


def feed_registry(registry: DataFrame, *feeds: str) -> DataFrame:
    """Topic names of the feeds named (``stock``, ``fx``) in the registry, of all where none is.

    A repeated name does not change a semi-join, so no shuffle is spent
    removing repeats here.
    """
    named = registry.where(F.col("feed").isin(*feeds)) if feeds else registry
    return named.select("topic").where(F.col("topic").isNotNull())


def select_topics(log: DataFrame, topics: list[str] | DataFrame) -> DataFrame:
    """Rows of the log whose topic is subscribed, exact and case-sensitive.

    ``topics`` is a DataFrame with a ``topic`` column, such as the registry's,
    or a short list of names.
    """
    if isinstance(topics, DataFrame):
        return log.join(topics.select("topic").distinct(), "topic", "left_semi")
    return log.where(F.col("topic").isin(*topics)) if topics else log.where(F.lit(False))


def topic_names(topics: list[str] | DataFrame) -> str:
    """Topic names as a Kafka subscription takes them; a registry has a row per topic."""
    names = {r.topic for r in topics.collect()} if isinstance(topics, DataFrame) else set(topics)
    return ",".join(sorted(names))


def offset_table(spark: SparkSession, offsets: str) -> DataFrame:
    """``topic, partition, start_offset`` of a JSON offset map: ``{"topic": {"0": 23}}``."""
    rows = [(topic, int(partition), offset) for topic, partitions in json.loads(offsets).items()
            for partition, offset in partitions.items()]
    return spark.createDataFrame(rows, "topic string, partition int, start_offset long")


def records_from(log: DataFrame, start: str | dt.datetime | DataFrame) -> DataFrame:
    """Records of the log at or above the start offset of their topic partition.

    ``start`` is ``"earliest"``, ``"latest"`` (nothing that is already there),
    a UTC time, for the lowest offset appended at or after it, or a DataFrame
    of ``topic, partition, start_offset``.  A topic partition without a start
    offset gives nothing.
    """
    if isinstance(start, str):
        if start not in ("earliest", "latest"):
            raise ValueError("a start is earliest, latest, a time or a table of offsets")
        return log if start == "earliest" else log.where(F.lit(False))
    if isinstance(start, dt.datetime):
        start = (log.where(F.col("timestamp") >= F.lit(start)).groupBy("topic", "partition")
                 .agg(F.min("offset").alias("start_offset")))
    starts = start.groupBy("topic", "partition").agg(F.min("start_offset").alias("start_offset"))
    return log.join(starts, ["topic", "partition"]).where("offset >= start_offset").select(log.columns)


@dataclass
class TopicSource:
    """Where the topic log comes from.

    ``format`` is ``"files"`` (parquet with the log's columns) or ``"kafka"``.
    ``max_files_per_trigger`` / ``max_offsets_per_trigger`` bound a
    micro-batch, which also bounds what keyed state functions hold at once.
    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a JSON offset map
    (``{"topic": {"0": 23}}``).  For the stream of a file log ``latest`` means
    that the files present when the query first starts are skipped (see
    ``streaming.jobs.start_from``); an offset map is for batch reads and Kafka.
    A restarted stream resumes from its checkpoint either way.
    """

    path: str | None = None
    format: str = "files"
    bootstrap_servers: str | None = None
    starting_offsets: str = "earliest"
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topics: list[str] | DataFrame,
             start: str | dt.datetime | DataFrame | None = None) -> DataFrame:
        """Batch read of the subscribed topics from ``start`` on.

        ``start`` is what ``records_from`` takes, or a JSON offset map; by
        default the source's ``starting_offsets``.
        """
        start = self.starting_offsets if start is None else start
        if isinstance(start, str) and start.lstrip().startswith("{"):
            start = offset_table(spark, start)
        if self.format != "kafka":
            return records_from(select_topics(spark.read.schema(TOPIC_LOG).parquet(self.path), topics), start)
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", topic_names(topics)))
        if isinstance(start, dt.datetime):
            # The broker finds the offsets of a time itself; later topics than that give nothing.
            reader = (reader.option("startingTimestamp", str(int(start.timestamp() * 1000)))
                      .option("startingOffsetsByTimestampStrategy", "latest"))
            start = "earliest"
        return records_from(reader.options(**self.options).load(), start)

    def read_stream(self, spark: SparkSession, topics: list[str] | DataFrame,
                    primed: bool | None = None) -> DataFrame:
        """Streaming read of the subscribed topics.

        A file log started from ``latest`` goes through
        ``streaming.jobs.start_from``, which passes ``primed``: ``True`` for
        the one-off run that marks the present files read (every record is
        filtered out), ``False`` once the checkpoint holds them.
        """
        if self.format == "kafka":
            reader = (spark.readStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.bootstrap_servers)
                      .option("subscribe", topic_names(topics))
                      .option("startingOffsets", self.starting_offsets)
                      .option("failOnDataLoss", "true"))
            if self.max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
            return reader.options(**self.options).load()
        reader = spark.readStream.schema(TOPIC_LOG)
        path = stream_path(spark, self.path)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError("a file topic log starts from its earliest or its latest file")
        if self.starting_offsets == "latest" and primed is None:
            raise ValueError("start a file log from latest with streaming.jobs.start_from")
        stream = select_topics(reader.options(**self.options).parquet(path), topics)
        return stream.where(F.lit(False)) if primed else stream


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a single file becomes a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_log(log: DataFrame) -> DataFrame:
    """Records with the payload as UTF-8 text; NULL values stay NULL."""
    return log.select("topic", "partition", "offset", "timestamp",
                      F.col("value").cast("string").alias("payload"))
