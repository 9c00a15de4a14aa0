"""Decoding topic messages into typed stock bars and FX quotes.

Both decoders share one step: the payload becomes a string map of its
top-level JSON fields, and each field of the feed's fixed payload schema
(``schemas.STOCK_PAYLOAD``, ``schemas.FX_PAYLOAD``) is looked up by exact
name and read leniently as its declared type.  Missing keys, JSON null, broken JSON and unreadable numbers
all give NULL rather than an error, so no payload can stop a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json_field_map, read_fields
from quotelake.operators.once import computed_once
from quotelake.schemas import (
    FX_EXCHANGE_RATE,
    FX_FROM,
    FX_PAYLOAD,
    FX_PAYLOAD_KEYS,
    FX_TIME,
    FX_TO,
    STOCK_PAYLOAD,
    STOCK_PAYLOAD_KEYS,
    STOCK_TIME,
    STOCK_VALUE,
    STOCK_VOLUME,
)

RECORD_ID = ("topic", "partition", "offset")


def _payload_text(log: DataFrame) -> Column:
    value = log.schema["value"].dataType.simpleString()
    return F.col("value").cast("string") if value == "binary" else F.col("value")


def payload_fields(log: DataFrame) -> DataFrame:
    """``topic, partition, offset, fields``: each payload as a string map."""
    return log.select(*RECORD_ID, json_field_map(_payload_text(log)).alias("fields"))


def _stock_columns(fields: Column) -> dict[str, Column]:
    return read_fields(fields, STOCK_PAYLOAD)


def _fx_columns(fields: Column) -> dict[str, Column]:
    return read_fields(fields, FX_PAYLOAD)


def _with_fields(log: DataFrame, keep: list[str]) -> DataFrame:
    """The log's ``keep`` columns plus ``_fields``, parsed once per record.

    Later projections read ``_fields`` several times; Catalyst keeps the
    parse in its own projection rather than inlining it into each use.
    """
    return log.select(*keep, json_field_map(_payload_text(log)).alias("_fields"))


def decode_stock_messages(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bars from stock topic records.

    ``symbol`` is the topic; ``time``, ``value`` (the close, 32-bit float) and
    ``volume`` (32-bit int) come from the payload.  ``partition``, ``offset``
    and ``timestamp`` are kept: they give the write order.  ``keep`` names
    further record columns (such as headers) to carry along.
    """
    cols = ["topic", "partition", "offset", "timestamp", *keep]
    c = _stock_columns(F.col("_fields"))
    return computed_once(_with_fields(log, cols), [
        F.col("topic").alias("symbol"),
        c[STOCK_TIME].alias("time"),
        c[STOCK_VALUE].alias("value"),
        c[STOCK_VOLUME].alias("volume"),
        *[F.col(k) for k in ("partition", "offset", "timestamp", *keep)],
    ])


def decode_fx_messages(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed quotes from FX topic records.

    The pair comes from the payload, as sent (no trimming or case change);
    the topic is kept alongside the write-order columns.
    """
    cols = ["topic", "partition", "offset", "timestamp", *keep]
    c = _fx_columns(F.col("_fields"))
    return computed_once(_with_fields(log, cols), [
        c[FX_FROM].alias("from_currency"),
        c[FX_TO].alias("to_currency"),
        c[FX_TIME].alias("time"),
        c[FX_EXCHANGE_RATE].alias("exchange_rate"),
        *[F.col(k) for k in ("topic", "partition", "offset", "timestamp", *keep)],
    ])


def decode_failures(log: DataFrame) -> DataFrame:
    """Records whose decoding leaves a payload field NULL, and why.

    ``log`` names the ``feed`` (``stock`` or ``fx``) of each record, which
    decides the keys expected.  ``not_json`` when the payload is not one JSON
    object; otherwise ``missing`` lists expected keys that are absent and
    ``bad`` those present but JSON null or unreadable.  Payloads are parsed
    once.  One row per record: landing copies, being exact copies, collapse.
    """
    fields, is_stock = F.col("_fields"), F.col("feed") == "stock"

    def unread(columns: dict[str, Column], keys: tuple[str, ...]) -> Column:
        return F.array(*[columns[k].isNull() for k in keys])

    judged = computed_once(_with_fields(log, [*RECORD_ID, "feed"]), [
        *[F.col(c) for c in (*RECORD_ID, "feed", "_fields")],
        F.when(is_stock, unread(_stock_columns(fields), STOCK_PAYLOAD_KEYS))
        .otherwise(unread(_fx_columns(fields), FX_PAYLOAD_KEYS)).alias("unread"),
    ])
    # Only the few records that fail are looked at key by key.
    keys = F.when(is_stock, F.array(*map(F.lit, STOCK_PAYLOAD_KEYS))).otherwise(F.array(*map(F.lit, FX_PAYLOAD_KEYS)))
    has = F.coalesce(fields, F.create_map().cast("map<string,string>"))
    missing = F.filter(keys, lambda k: ~F.array_contains(F.map_keys(has), k))
    bad = F.filter(keys, lambda k, i: F.array_contains(F.map_keys(has), k) & F.get("unread", i))
    not_json = fields.isNull()
    empty = F.array().cast("array<string>")
    return (judged.where(F.array_contains("unread", True))
            .select(*RECORD_ID, "feed", not_json.alias("not_json"),
                    F.when(not_json, empty).otherwise(F.array_sort(missing)).alias("missing"),
                    F.array_sort(bad).alias("bad"))
            .distinct())


def first_null_reason(key_columns: list[str]) -> Column:
    """Name of the first NULL column among ``key_columns``."""
    reason = None
    for name in key_columns:
        reason = (F.when(F.col(name).isNull(), F.lit(name)) if reason is None
                  else reason.when(F.col(name).isNull(), F.lit(name)))
    return reason


def has_null(key_columns: list[str] | tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key_columns])


def split_unkeyed(decoded: DataFrame, key_columns: list[str] | tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``(keyed, unkeyed)``: rows whose table key has a NULL are quarantined.

    An empty string is a value, not NULL.  Quarantined rows are never stored
    or aggregated.
    """
    null_key = has_null(key_columns)
    return decoded.where(~null_key), decoded.where(null_key)


def unkeyed_report(unkeyed: DataFrame, feed: str, key_columns: list[str],
                   topic_column: str = "topic") -> DataFrame:
    """One row per quarantined record: its id, feed and first NULL key column."""
    return (unkeyed.select(F.col(topic_column).alias("topic"), "partition", "offset",
                           F.lit(feed).alias("feed"),
                           first_null_reason(key_columns).alias("reason"))
            .distinct())


def unkeyed_records(log: DataFrame) -> DataFrame:
    """The quarantine of both feeds in one pass: records whose table key has a NULL.

    ``log`` names the ``feed`` of each record.  ``reason`` is the first NULL
    key column: ``time`` for stock; ``time``, ``from_currency``,
    ``to_currency`` in that order for FX.
    """
    fields = F.col("_fields")
    stock, fx = _stock_columns(fields), _fx_columns(fields)
    stock_reason = F.when(stock[STOCK_TIME].isNull(), F.lit("time"))
    fx_reason = (F.when(fx[FX_TIME].isNull(), F.lit("time"))
                 .when(fx[FX_FROM].isNull(), F.lit("from_currency"))
                 .when(fx[FX_TO].isNull(), F.lit("to_currency")))
    judged = computed_once(_with_fields(log, [*RECORD_ID, "feed"]), [
        *[F.col(c) for c in (*RECORD_ID, "feed")],
        F.when(F.col("feed") == "stock", stock_reason).otherwise(fx_reason).alias("reason"),
    ])
    return judged.where(F.col("reason").isNotNull()).distinct()
