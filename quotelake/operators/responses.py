"""Raw quote-service responses: parse, validate, skip unchanged, flatten.

Intraday (stock bar) responses carry a snapshot marker (the latest bar time)
and a series of bars; FX responses carry one quote.  Bodies are parsed with
declared schemas.  A first pass reads only the top level as text, which tells
broken JSON apart from a field of the wrong shape; a second reads the typed
fields the job needs (Catalyst prunes unused ones).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import sole_json_object, to_float32, to_int32, to_utc_timestamp
from quotelake.operators.once import computed_once
from quotelake.operators.sequence import DEFAULT_BUCKET_SECONDS, previous_value
from quotelake.schemas import (
    BAR_TEXTS,
    FX_BODY,
    FX_FROM_CODE,
    FX_QUOTE,
    FX_RATE,
    FX_REFRESHED,
    FX_TO_CODE,
    INTRADAY_MARKER,
    INTRADAY_META,
    INTRADAY_SERIES,
    NOTICE_FIELDS,
    RESPONSE_ENVELOPE,
    intraday_body,
)

# The marker settles the order of different snapshots under one poll id.
POLL_ORDER = ["polled_at", "poll_id", "marker"]


def _parse_bodies(polls: DataFrame, keep: list[str], document) -> DataFrame:
    """``keep`` plus ``_env`` (top level as text) and ``_doc`` (typed), each parsed once."""
    body = F.col("body")
    return polls.select(
        *keep,
        sole_json_object(body, RESPONSE_ENVELOPE).alias("_env"),
        F.from_json(body, document).alias("_doc"),
    )


def _parsed_flag() -> Column:
    return F.col("_env").isNotNull()


def _notice() -> Column:
    return F.coalesce(*[F.col("_env").getField(n) for n in NOTICE_FIELDS])


def parse_intraday_responses(polls: DataFrame, keep: tuple[str, ...] = (),
                             texts: dict[str, str] = BAR_TEXTS) -> DataFrame:
    """Envelope plus ``parsed``, ``marker``, ``bars`` and ``notice`` (and ``keep``).

    ``bars`` maps each bar key, as sent, to its ``texts``, by default close and
    volume; it is NULL when the series is absent or not an object and empty when the object
    is.  Nothing is trimmed or case-folded.
    """
    cols = ["poll_id", "symbol", "polled_at", *keep]
    staged = _parse_bodies(polls, cols, intraday_body(texts)).withColumn("parsed", _parsed_flag())
    doc = F.col("_doc")
    series = doc.getField(INTRADAY_SERIES)
    bars = F.transform_values(series, lambda _, v: F.struct(
        *[v.getField(field).alias(name) for name, field in texts.items()]))
    parsed = F.col("parsed")
    return computed_once(staged, [
        F.col("poll_id"), F.col("symbol"), F.col("polled_at"),
        parsed,
        F.when(parsed, doc.getField(INTRADAY_META).getField(INTRADAY_MARKER)).alias("marker"),
        F.when(parsed, bars).alias("bars"),
        F.when(parsed, _notice()).alias("notice"),
        *[F.col(k) for k in keep],
    ])


def intraday_reason(parsed: DataFrame) -> Column:
    """Why a parsed intraday response is invalid, NULL when it is valid."""
    return (F.when(~F.col("parsed"), F.lit("not_json"))
            .when(F.col("marker").isNull(), F.lit("no_marker"))
            .when(F.col("bars").isNull(), F.lit("no_series")))


def valid_intraday(parsed: DataFrame) -> DataFrame:
    """Responses that carry a snapshot marker and a bar series (maybe empty)."""
    return parsed.where(F.col("parsed") & F.col("marker").isNotNull() & F.col("bars").isNotNull())


def changed_snapshots(valid: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Valid responses whose marker differs from the symbol's previous valid one.

    Per symbol in poll order (``polled_at``, then ``poll_id``); the first
    valid poll is compared with the empty string.  Markers A, A, B, A accept
    A, B, A: a marker need not be newer, only different.  Adds
    ``previous_marker`` and ``accepted``; keep ``accepted`` rows to skip
    unchanged snapshots.
    """
    return (previous_value(valid, ["symbol"], POLL_ORDER, "marker", "previous_marker",
                           default=F.lit(""), bucket_seconds=bucket_seconds)
            .withColumn("accepted", F.col("marker") != F.col("previous_marker")))


def rejected_intraday(parsed: DataFrame, judged: DataFrame) -> DataFrame:
    """Every poll that is not accepted, with the first reason that applies.

    ``parsed`` is the output of ``parse_intraday_responses``; ``judged`` that
    of ``changed_snapshots``.  Reasons: ``not_json``, ``no_marker``,
    ``no_series``, ``unchanged``.
    """
    invalid = (parsed.withColumn("reason", intraday_reason(parsed))
               .where(F.col("reason").isNotNull())
               .select("poll_id", "symbol", "polled_at", "reason", "notice"))
    unchanged = (judged.where(~F.col("accepted"))
                 .select("poll_id", "symbol", "polled_at", F.lit("unchanged").alias("reason"),
                         "notice"))
    return invalid.unionByName(unchanged)


def flatten_bars(accepted: DataFrame, keep: tuple[str, ...] = (), prices: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar of each accepted snapshot, numbered oldest first.

    ``position`` is the 0-based rank of the bar key within its poll, by key
    text; for well-formed keys that is time order, whatever order the body
    lists them in.  ``time``, ``value`` (close) and ``volume`` are typed, and so
    are further ``prices`` that the responses were parsed with.  ``keep`` names
    poll columns to carry along.  Per-row work: no shuffle.
    """
    entries = F.array_sort(F.map_entries(F.col("bars")))
    exploded = accepted.select(
        "poll_id", "symbol", "polled_at", *keep,
        F.posexplode(entries).alias("position", "entry"))
    return exploded.select(
        "poll_id",
        F.col("position").cast("int").alias("position"),
        F.col("entry.key").alias("bar_key"),
        "symbol",
        to_utc_timestamp(F.col("entry.key")).alias("time"),
        to_float32(F.col("entry.value.close")).alias("value"),
        to_int32(F.col("entry.value.volume")).alias("volume"),
        *[to_float32(F.col(f"entry.value.{price}")).alias(price) for price in prices],
        "polled_at", *keep,
    )


def parse_fx_responses(polls: DataFrame) -> DataFrame:
    """Envelope plus ``parsed``, ``has_quote``, the quote fields as text and ``notice``."""
    staged = (_parse_bodies(polls, ["poll_id", "from_currency", "to_currency", "polled_at"], FX_BODY)
              .withColumn("parsed", _parsed_flag()))
    quote = F.col("_doc").getField(FX_QUOTE)
    staged = staged.withColumn("has_quote", F.col("parsed") & quote.isNotNull())
    has_quote = F.col("has_quote")

    def field(name: str) -> Column:
        return F.when(has_quote, quote.getField(name))

    return computed_once(staged, [
        F.col("poll_id"), F.col("from_currency"), F.col("to_currency"), F.col("polled_at"),
        F.col("parsed"),
        has_quote,
        field(FX_FROM_CODE).alias("from_code"),
        field(FX_TO_CODE).alias("to_code"),
        field(FX_RATE).alias("rate_text"),
        field(FX_REFRESHED).alias("refreshed_text"),
        F.when(F.col("parsed"), _notice()).alias("notice"),
    ])


def valid_fx(parsed: DataFrame) -> DataFrame:
    """Responses that carry a quote.  There is no freshness check."""
    return parsed.where(F.col("has_quote"))


def rejected_fx(parsed: DataFrame) -> DataFrame:
    """Polls without a quote: ``not_json`` or ``no_quote``, with any notice."""
    return (parsed.where(~F.col("has_quote"))
            .select("poll_id", "from_currency", "to_currency", "polled_at",
                    F.when(~F.col("parsed"), F.lit("not_json")).otherwise(F.lit("no_quote"))
                    .alias("reason"),
                    "notice"))


def extract_fx_quotes(valid: DataFrame) -> DataFrame:
    """Codes as sent, the rate as a 32-bit float and the refresh time in UTC.

    The requested pair is kept as ``requested_from`` and ``requested_to``.
    """
    return valid.select(
        "poll_id", "polled_at",
        F.col("from_code").alias("from_currency"),
        F.col("to_code").alias("to_currency"),
        to_utc_timestamp(F.col("refreshed_text")).alias("time"),
        to_float32(F.col("rate_text")).alias("exchange_rate"),
        F.col("from_currency").alias("requested_from"),
        F.col("to_currency").alias("requested_to"),
    )
