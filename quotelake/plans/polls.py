"""Raw polls to topic messages: validate, skip unchanged, flatten, encode, publish."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import responses as R
from quotelake.operators.decode import decode_fx_messages, decode_stock_messages, split_unkeyed
from quotelake.operators.encode import (
    encode_fx_messages,
    encode_stock_messages,
    snapshot_publish_base,
)
from quotelake.operators.latest import latest_per_key
from quotelake.operators.windows import fx_window_stats
from quotelake.plans.common import FeedTables
from quotelake.plans.tables import merged
from quotelake.schemas import CANDLE_TEXTS, FX_KEY, STOCK_KEY
from quotelake.session import kept, new_run_dir
from quotelake.sinks.topics import as_log_records, read_topic_store, write_kafka, write_topic_store

POLL_COLUMNS = ["poll_id", "symbol", "polled_at", "marker"]


def intraday_response_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Each intraday response's snapshot marker and bar series, with its envelope."""
    return R.parse_intraday_responses(FeedTables(spark, tables).intraday_polls()).drop("notice")


def fx_response_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Each FX response's quote fields as text, with the requested pair."""
    return R.parse_fx_responses(FeedTables(spark, tables).fx_polls()).drop("notice")


def _parsed_intraday(spark, tables):
    return R.parse_intraday_responses(FeedTables(spark, tables).intraday_polls())


def intraday_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Intraday responses with a snapshot marker and a bar series."""
    return R.valid_intraday(_parsed_intraday(spark, tables)).select(*POLL_COLUMNS)


def intraday_changed_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Valid intraday responses whose marker changed since the symbol's last valid one."""
    judged = R.changed_snapshots(R.valid_intraday(_parsed_intraday(spark, tables)))
    return judged.where("accepted").select(*POLL_COLUMNS)


def rejected_intraday(spark: SparkSession, tables: str) -> DataFrame:
    """Every intraday poll not accepted, with its reason and any notice text."""
    parsed = _parsed_intraday(spark, tables)
    return R.rejected_intraday(parsed, R.changed_snapshots(R.valid_intraday(parsed)))


def fx_valid(spark: SparkSession, tables: str) -> DataFrame:
    """FX responses carrying a quote; repeats are kept."""
    parsed = R.parse_fx_responses(FeedTables(spark, tables).fx_polls())
    return R.valid_fx(parsed).select("poll_id", "from_currency", "to_currency", "polled_at")


def rejected_fx(spark: SparkSession, tables: str) -> DataFrame:
    """FX polls without a quote, with the reason and any notice text."""
    return R.rejected_fx(R.parse_fx_responses(FeedTables(spark, tables).fx_polls()))


def judged_snapshots(parsed: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Valid intraday responses with ``n_bars`` and whether each is ``accepted``, as a changed snapshot.

    ``earlier`` holds each symbol's last ``marker`` and the number of bars
    ``published`` before these polls, as ``snapshot_progress`` returns them.  It
    enters as one accepted row per symbol before all polls, without ``bars``.
    """
    valid = R.valid_intraday(parsed).withColumn("n_bars", F.size("bars").cast("long"))
    if earlier is not None:
        valid = valid.unionByName(earlier.select(
            "symbol", "marker", F.timestamp_seconds(F.lit(0)).alias("polled_at"),
            F.col("published").alias("n_bars")), allowMissingColumns=True)
    return R.changed_snapshots(valid).withColumn("accepted", F.col("accepted") | F.col("bars").isNull())


def snapshot_progress(judged: DataFrame) -> DataFrame:
    """Per symbol the last valid ``marker`` and the number of bars ``published`` so far."""
    return judged.groupBy("symbol").agg(
        F.max_by("marker", F.struct(*R.POLL_ORDER)).alias("marker"),
        F.sum(F.when(F.col("accepted"), F.col("n_bars")).otherwise(0)).alias("published"))


def accepted_bars(spark: SparkSession, tables: str) -> DataFrame:
    """The bars of accepted snapshots, numbered oldest first within their poll."""
    judged = R.changed_snapshots(R.valid_intraday(_parsed_intraday(spark, tables)))
    return R.flatten_bars(judged.where("accepted"))


def intraday_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """One row per bar of each accepted snapshot, typed."""
    return accepted_bars(spark, tables).select("poll_id", "bar_key", "symbol", "time", "value", "volume")


def intraday_ordered(spark: SparkSession, tables: str) -> DataFrame:
    """Bars of accepted snapshots numbered oldest first within their poll."""
    return accepted_bars(spark, tables).select("poll_id", "position", "bar_key", "symbol", "time",
                                               "value", "volume")


def fx_quotes_of(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quotes, rejected)`` of parsed FX responses."""
    return R.extract_fx_quotes(R.valid_fx(parsed)), R.rejected_fx(parsed)


def _fx_quotes(spark: SparkSession, tables: str) -> DataFrame:
    return fx_quotes_of(R.parse_fx_responses(FeedTables(spark, tables).fx_polls()))[0]


def fx_quote_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Codes, rate and refresh time of each FX response carrying a quote."""
    return _fx_quotes(spark, tables).select("poll_id", "polled_at", "from_currency", "to_currency", "time",
                                            "exchange_rate")


def stock_messages_of(parsed: DataFrame, earlier: DataFrame | None = None,
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(messages, rejected, progress)`` of parsed intraday responses: the ingest up to publishing.

    Given ``earlier`` progress, messages are numbered on from there.
    """
    judged = judged_snapshots(parsed, earlier)
    numbered = snapshot_publish_base(judged.where("accepted"), "n_bars").where("bars IS NOT NULL")
    messages = encode_stock_messages(R.flatten_bars(numbered, keep=("seq_base",)))
    return messages, R.rejected_intraday(parsed, judged), snapshot_progress(judged)


def stock_message_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Each ordered bar of an accepted snapshot as a stock message, in publish order."""
    return stock_messages_of(_parsed_intraday(spark, tables))[0].drop("polled_at")


def fx_message_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Each extracted FX quote as a message on the topic of its requested pair."""
    return encode_fx_messages(_fx_quotes(spark, tables)).drop("polled_at")


@dataclass
class IngestOutputs:
    """Where an ingest publishes: a topic store, or the Kafka cluster named, and a reject table."""

    topics: str | None
    rejects: str
    kafka: str | None = None


STOCK_HEADERS = ["poll_id", "position"]
FX_HEADERS = ["poll_id"]


def _publish(messages: DataFrame, headers: list[str], out: IngestOutputs, mode: str) -> None:
    if out.kafka:
        write_kafka(messages, out.kafka, order=("seq",))
    else:
        write_topic_store(as_log_records(messages, headers=headers), out.topics, mode)


def publish_intraday(polls: DataFrame, out: IngestOutputs, mode: str = "overwrite") -> None:
    """Validate, skip unchanged snapshots, flatten, order, encode and publish.

    Every bar of an accepted snapshot is published on the symbol's topic,
    keyed by symbol, oldest first, snapshots in poll order; rejected polls go
    to ``out.rejects`` with their reason.  The same polls always publish the
    same messages, so a rerun in overwrite mode is idempotent.
    """
    with kept(R.parse_intraday_responses(polls)) as parsed:
        msgs, rejected, _ = stock_messages_of(parsed)
        _publish(msgs, STOCK_HEADERS, out, mode)
        rejected.write.mode(mode).parquet(out.rejects)


def publish_fx(polls: DataFrame, out: IngestOutputs, mode: str = "overwrite") -> None:
    """Validate, extract and publish every FX quote on its pair's topic."""
    with kept(R.parse_fx_responses(polls)) as parsed:
        quotes, rejected = fx_quotes_of(parsed)
        _publish(encode_fx_messages(quotes), FX_HEADERS, out, mode)
        rejected.write.mode(mode).parquet(out.rejects)


def read_published(spark: SparkSession, topics: str, headers: str) -> DataFrame:
    return read_topic_store(spark, topics, headers)


def _outputs(spark: SparkSession, job: str) -> IngestOutputs:
    run = new_run_dir(spark, job)
    return IngestOutputs(topics=f"{run}/topics", rejects=f"{run}/rejected")


def intraday_poll_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The intraday ingest end to end; returns the published messages read back."""
    out = _outputs(spark, "intraday_poll_ingest")
    publish_intraday(FeedTables(spark, tables).intraday_polls(), out)
    back = read_published(spark, out.topics, "poll_id bigint, position int")
    return back.select("topic", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"), "poll_id", "position",
                       F.col("offset").alias("seq"))


def fx_poll_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The FX ingest end to end; returns the published messages read back."""
    out = _outputs(spark, "fx_poll_ingest")
    publish_fx(FeedTables(spark, tables).fx_polls(), out)
    back = read_published(spark, out.topics, "poll_id bigint")
    return back.select("topic", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"), "poll_id",
                       F.col("offset").alias("seq"))


def polls_to_stock_table(spark: SparkSession, tables: str) -> DataFrame:
    """Raw intraday polls to the keyed stocks table, through the published topics."""
    out = _outputs(spark, "polls_to_stock_table")
    publish_intraday(FeedTables(spark, tables).intraday_polls(), out)
    bars = decode_stock_messages(read_published(spark, out.topics, "poll_id bigint, position int"))
    return merged(STOCK_KEY, ("value", "volume"), bars)


CANDLE_PRICES = ("open", "high", "low")


def daily_candles(bars: DataFrame) -> DataFrame:
    """One candle per symbol and UTC day from flattened bars with ``CANDLE_PRICES``.

    A bar published more than once counts as it was last published.  The first
    and last bar of the day give open and close, NULLs included; high, low and
    volume leave NULLs out.
    """
    latest = latest_per_key(bars.where("time IS NOT NULL"), STOCK_KEY, ["polled_at", "poll_id", "position"],
                            [*CANDLE_PRICES, "value", "volume"])
    return latest.groupBy("symbol", F.to_date("time").alias("day")).agg(
        F.min_by("open", "time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("value", "time").alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("bars"))


def write_daily_candles(polls: DataFrame, candles: str, rejects: str) -> None:
    """Write the candles of raw intraday polls, and the polls not accepted with their reason."""
    with kept(R.parse_intraday_responses(polls, texts=CANDLE_TEXTS)) as parsed:
        judged = R.changed_snapshots(R.valid_intraday(parsed))
        daily_candles(R.flatten_bars(judged.where("accepted"), prices=CANDLE_PRICES)).write.parquet(candles)
        R.rejected_intraday(parsed, judged).write.parquet(rejects)


def polls_to_daily_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Raw intraday polls to one candle per stock and day."""
    run = new_run_dir(spark, "polls_to_daily_candles")
    write_daily_candles(FeedTables(spark, tables).intraday_polls(), f"{run}/candles", f"{run}/rejected")
    return spark.read.parquet(f"{run}/candles")


def polls_to_fx_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Raw FX polls to per-pair window statistics, through the published topics."""
    out = _outputs(spark, "polls_to_fx_stats")
    publish_fx(FeedTables(spark, tables).fx_polls(), out)
    back = read_published(spark, out.topics, "poll_id bigint")
    keyed, _ = split_unkeyed(decode_fx_messages(back, keep=("poll_id",)), FX_KEY)
    return fx_window_stats(keyed, order=["time", "timestamp", "poll_id"])
