"""The health of every registered topic, from one pass over the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import json_field_map, read_fields
from quotelake.operators.once import computed_once
from quotelake.plans.common import FX_FEED, FeedTables
from quotelake.schemas import FX_FROM, FX_PAYLOAD, FX_TIME, FX_TO, STOCK_PAYLOAD, STOCK_TIME
from quotelake.streaming.jobs import WATERMARK_MINUTES

COUNTS = ("records", "copies", "failed", "unkeyed", "missing_offsets", "late")


def topic_health(log: DataFrame, registry: DataFrame, late_minutes: int = WATERMARK_MINUTES) -> DataFrame:
    """One row per registered topic: traffic, landing copies, failures, lost offsets and late quotes.

    A record is one ``(topic, partition, offset)``; its landing copies only add
    to ``copies``.  Payloads are parsed once, and only flags are shuffled.
    Records are counted by their id first, so a busy topic is spread over all tasks.
    """
    topics = registry.select("topic", "feed").where("topic IS NOT NULL")
    rows = log.join(topics, "topic").select(
        "topic", "feed", "partition", "offset", "timestamp", json_field_map(F.col("value").cast("string")).alias("_fields"))
    is_fx = F.col("feed") == FX_FEED
    stock, fx = read_fields(F.col("_fields"), STOCK_PAYLOAD), read_fields(F.col("_fields"), FX_PAYLOAD)

    def any_null(columns) -> Column:
        return F.exists(F.array(*[c.isNull() for c in columns]), lambda x: x)

    fx_key = [fx[name] for name in (FX_TIME, FX_FROM, FX_TO)]
    judged = computed_once(rows, [
        *[F.col(c) for c in ("topic", "partition", "offset", "timestamp")],
        F.when(is_fx, fx[FX_TIME]).otherwise(stock[STOCK_TIME]).alias("event"),
        F.when(is_fx, any_null(fx.values())).otherwise(any_null(stock.values())).alias("failed"),
        F.when(is_fx, any_null(fx_key)).otherwise(stock[STOCK_TIME].isNull()).alias("unkeyed"),
        is_fx.alias("is_fx"),
    ])
    late = F.col("is_fx") & (F.col("event") < F.col("timestamp") - F.expr(f"INTERVAL {late_minutes} MINUTES"))
    records = judged.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("rows"), F.max("timestamp").alias("timestamp"), F.max("event").alias("event"),
        F.max("failed").alias("failed"), F.max("unkeyed").alias("unkeyed"),
        F.max(F.coalesce(late, F.lit(False))).alias("late"))
    partitions = records.groupBy("topic", "partition").agg(
        F.count("*").alias("records"), F.sum(F.col("rows") - 1).alias("copies"),
        F.count_if("failed").alias("failed"), F.count_if("unkeyed").alias("unkeyed"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing_offsets"),
        F.count_if("late").alias("late"), F.max("timestamp").alias("last_append"), F.max("event").alias("last_event"))
    totals = partitions.groupBy("topic").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("last_append").alias("last_append"),
        F.max("last_event").alias("last_event"))
    return registry.select("topic", "feed").join(totals, "topic", "left").select(
        "topic", "feed", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        "last_append", "last_event")


def feed_health_report(spark: SparkSession, tables: str) -> DataFrame:
    """Health of every registered topic, silent ones included."""
    t = FeedTables(spark, tables)
    return topic_health(t.log(), t.registry())
