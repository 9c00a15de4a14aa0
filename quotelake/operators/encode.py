"""Encoding bars and quotes as topic messages, in publish order.

A stock message goes to the topic named by its symbol and an FX message to
``<from>_and_<to>`` of the requested pair; the message key is the topic name,
so a key always maps to one topic partition and offsets order its writes.
``seq`` is the 0-based position of a message within its topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import format_event_time, pair_topic
from quotelake.operators.sequence import running_total
from quotelake.schemas import (
    FX_EXCHANGE_RATE,
    FX_FROM,
    FX_TIME,
    FX_TO,
    STOCK_TIME,
    STOCK_VALUE,
    STOCK_VOLUME,
)


def stock_payload(time: Column, value: Column, volume: Column) -> Column:
    """JSON payload of a bar; NULL fields are left out."""
    return F.to_json(F.named_struct(
        F.lit(STOCK_TIME), format_event_time(time),
        F.lit(STOCK_VALUE), value,
        F.lit(STOCK_VOLUME), volume,
    ))


def fx_payload(from_currency: Column, to_currency: Column, rate: Column, time: Column) -> Column:
    """JSON payload of a quote; NULL fields are left out."""
    return F.to_json(F.named_struct(
        F.lit(FX_FROM), from_currency,
        F.lit(FX_TO), to_currency,
        F.lit(FX_EXCHANGE_RATE), rate,
        F.lit(FX_TIME), format_event_time(time),
    ))


def snapshot_publish_base(accepted: DataFrame, n_bars: str = "size(bars)") -> DataFrame:
    """Per accepted snapshot, ``seq_base``: bars published before it on its topic.

    Snapshots publish in poll order per symbol, each with all of its bars
    (the expression ``n_bars`` counts them), so a bar's ``seq`` is
    ``seq_base + position``.  Computed per poll, before the bars are exploded.
    """
    return running_total(accepted, ["symbol"], ["polled_at", "poll_id"], F.expr(n_bars), "seq_base")


def encode_stock_messages(bars: DataFrame) -> DataFrame:
    """``topic, key, value, poll_id, position, seq`` plus ``polled_at``.

    ``bars`` are flattened bars carrying ``seq_base`` of their snapshot.
    """
    return bars.select(
        F.col("symbol").alias("topic"),
        F.col("symbol").alias("key"),
        stock_payload(F.col("time"), F.col("value"), F.col("volume")).alias("value"),
        "poll_id", "position",
        (F.col("seq_base") + F.col("position")).cast("long").alias("seq"),
        "polled_at",
    )


def fx_messages(quotes: DataFrame) -> DataFrame:
    """``topic, key, value, poll_id, polled_at`` of extracted quotes, not yet numbered.

    The topic comes from the requested pair (the envelope), the payload from
    the quote.
    """
    topic = pair_topic(F.col("requested_from"), F.col("requested_to"))
    return quotes.select(
        topic.alias("topic"), topic.alias("key"),
        fx_payload(F.col("from_currency"), F.col("to_currency"), F.col("exchange_rate"),
                   F.col("time")).alias("value"),
        "poll_id", "polled_at",
    )


def encode_fx_messages(quotes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``topic, key, value, poll_id, seq`` plus ``polled_at``.

    ``seq`` ranks a topic's quotes by ``polled_at``, then ``poll_id``.  It goes
    on from the ``published`` messages that ``earlier`` names for a ``topic``.
    """
    messages = fx_messages(quotes).withColumn("n", F.lit(1).cast("long"))
    if earlier is not None:
        messages = messages.unionByName(earlier.select(
            "topic", F.timestamp_seconds(F.lit(0)).alias("polled_at"), F.col("published").alias("n")),
            allowMissingColumns=True)
    ranked = running_total(messages, ["topic"], ["polled_at", "poll_id"], "n", "seq")
    return ranked.where(F.col("value").isNotNull()).select("topic", "key", "value", "poll_id", "seq", "polled_at")
