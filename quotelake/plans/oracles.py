"""DuckDB SQL stating what the jobs return, over the same tables as views.

Each constant restates one job in plain SQL, independently of Spark, and the
tests compare the job's rows with it.  The fragments below build the shared
parts: lenient field reads (the same patterns as ``quotelake.functions``),
the decoded feeds and the keyed-table rule.  Output times are UTC without a
zone, as Spark's session-UTC timestamps collect.
"""

from __future__ import annotations

# Patterns of the lenient readers, as in quotelake.functions.parsing.
ISO_DATE_TIME = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?"
DECIMAL_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
WHOLE_NUMBER = r"[+-]?\d+"


def utc_time(x: str) -> str:
    zoned = r"(Z|[+-]\d{2}:?\d{2})$"
    return (f"(CASE WHEN regexp_full_match({x}, '{ISO_DATE_TIME}') THEN "
            f"CASE WHEN regexp_matches({x}, '{zoned}') "
            f"THEN CAST(TRY_CAST({x} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) "
            f"ELSE TRY_CAST({x} AS TIMESTAMP) END END)")


def float32(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_NUMBER}') THEN TRY_CAST({x} AS FLOAT) END)"


def int32(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{WHOLE_NUMBER}') THEN TRY_CAST({x} AS INTEGER) END)"


def json_object(text: str) -> str:
    """The text as JSON when it is one complete JSON object, else NULL."""
    return (f"(CASE WHEN {text} IS NOT NULL AND json_valid({text}) "
            f"AND json_type({text}) = 'OBJECT' AND rtrim({text}) LIKE '%}}' "
            f"THEN {text} END)")


def field(j: str, key: str) -> str:
    return f"({j} ->> '$.\"{key}\"')"


def utc(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS TIMESTAMP)"


def feed_records(feed: str) -> str:
    return f"""
  SELECT topic, "partition", "offset", {utc('"timestamp"')} AS "timestamp",
         {json_object('TRY(decode(value))')} AS j
  FROM feed_messages
  WHERE topic IN (SELECT topic FROM feed_topics WHERE feed = '{feed}')"""


STOCK_BARS = f"""
stock_records AS ({feed_records('stock')}),
stock_bars AS (
  SELECT topic AS symbol,
         {utc_time(field('j', 'Timestamp'))} AS time,
         {float32(field('j', 'Value'))} AS value,
         {int32(field('j', 'Volume'))} AS volume,
         "partition", "offset", "timestamp", j
  FROM stock_records)"""

FX_QUOTES = f"""
fx_records AS ({feed_records('fx')}),
fx_quotes AS (
  SELECT {field('j', 'From Currency Code')} AS from_currency,
         {field('j', 'To Currency Code')} AS to_currency,
         {utc_time(field('j', 'Last Refreshed'))} AS time,
         {float32(field('j', 'Exchange Rate'))} AS exchange_rate,
         topic, "partition", "offset", "timestamp", j
  FROM fx_records)"""

STOCK_DECODE_SQL = f"""
WITH {STOCK_BARS}
SELECT symbol, time, value, volume, "partition", "offset", "timestamp" FROM stock_bars"""

FX_DECODE_SQL = f"""
WITH {FX_QUOTES}
SELECT from_currency, to_currency, time, exchange_rate, topic, "partition", "offset", "timestamp"
FROM fx_quotes"""


def _failure_lists(keys: dict[str, str]) -> tuple[str, str]:
    missing = ", ".join(
        f"CASE WHEN NOT json_exists(j, '$.\"{k}\"') THEN '{k}' END" for k in keys)
    bad = ", ".join(
        f"CASE WHEN json_exists(j, '$.\"{k}\"') AND {typed} IS NULL THEN '{k}' END"
        for k, typed in keys.items())
    return (f"list_sort(list_distinct([{missing}]))", f"list_sort(list_distinct([{bad}]))")


_STOCK_MISSING, _STOCK_BAD = _failure_lists(
    {"Timestamp": "time", "Value": "value", "Volume": "volume"})
_FX_MISSING, _FX_BAD = _failure_lists(
    {"From Currency Code": "from_currency", "To Currency Code": "to_currency",
     "Exchange Rate": "exchange_rate", "Last Refreshed": "time"})

DECODE_FAILURES_SQL = f"""
WITH {STOCK_BARS}, {FX_QUOTES}
SELECT DISTINCT symbol AS topic, "partition", "offset", 'stock' AS feed, j IS NULL AS not_json,
       CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE {_STOCK_MISSING} END AS missing,
       CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE {_STOCK_BAD} END AS bad
FROM stock_bars WHERE time IS NULL OR value IS NULL OR volume IS NULL
UNION ALL
SELECT DISTINCT topic, "partition", "offset", 'fx' AS feed, j IS NULL AS not_json,
       CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE {_FX_MISSING} END AS missing,
       CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE {_FX_BAD} END AS bad
FROM fx_quotes
WHERE from_currency IS NULL OR to_currency IS NULL OR time IS NULL OR exchange_rate IS NULL"""

UNKEYED_MESSAGES_SQL = f"""
WITH {STOCK_BARS}, {FX_QUOTES}
SELECT DISTINCT symbol AS topic, "partition", "offset", 'stock' AS feed, 'time' AS reason
FROM stock_bars WHERE time IS NULL
UNION ALL
SELECT DISTINCT topic, "partition", "offset", 'fx' AS feed,
       CASE WHEN time IS NULL THEN 'time' WHEN from_currency IS NULL THEN 'from_currency'
            ELSE 'to_currency' END AS reason
FROM fx_quotes WHERE time IS NULL OR from_currency IS NULL OR to_currency IS NULL"""


def latest(source: str, keys: str, values: str, order: str) -> str:
    """Last write per key of ``source``: the row ranked first by ``order`` descending."""
    return f"""
  SELECT {keys}, {values} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM {source})
  WHERE rn = 1"""


STOCK_TABLE_REBUILD_SQL = f"""
WITH {STOCK_BARS},
keyed AS (SELECT * FROM stock_bars WHERE time IS NOT NULL)
{latest('keyed', 'symbol, time', 'value, volume',
        '"timestamp" DESC, "partition" DESC, "offset" DESC')}"""

FX_TABLE_REBUILD_SQL = f"""
WITH {FX_QUOTES},
keyed AS (SELECT * FROM fx_quotes
          WHERE time IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL)
{latest('keyed', 'from_currency, to_currency, time', 'exchange_rate',
        '"timestamp" DESC, "partition" DESC, "offset" DESC')}"""

STOCK_UPSERT_MERGE_SQL = f"""
WITH {STOCK_BARS},
writes AS (
  SELECT symbol, {utc('time')} AS time, value, volume, 0 AS w_rank,
         NULL::TIMESTAMP AS "timestamp", NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
  FROM stored_bars
  UNION ALL
  SELECT symbol, time, value, volume, 1, "timestamp", "partition", "offset"
  FROM stock_bars WHERE time IS NOT NULL)
{latest('writes', 'symbol, time', 'value, volume',
        'w_rank DESC, "timestamp" DESC, "partition" DESC, "offset" DESC')}"""

FX_UPSERT_MERGE_SQL = f"""
WITH {FX_QUOTES},
writes AS (
  SELECT from_currency, to_currency, {utc('time')} AS time, exchange_rate, 0 AS w_rank,
         NULL::TIMESTAMP AS "timestamp", NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
  FROM stored_rates
  UNION ALL
  SELECT from_currency, to_currency, time, exchange_rate, 1, "timestamp", "partition", "offset"
  FROM fx_quotes
  WHERE time IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL)
{latest('writes', 'from_currency, to_currency, time', 'exchange_rate',
        'w_rank DESC, "timestamp" DESC, "partition" DESC, "offset" DESC')}"""


def window_stats(source: str, keys: str, value: str, order: str) -> str:
    """Per 15-minute window and key: max, min, opening, closing and count of ``source``."""
    return f"""
  SELECT start_time, start_time + INTERVAL 15 MINUTE AS end_time, {keys},
         max({value}) AS max_value, min({value}) AS min_value,
         max(CASE WHEN r_open = 1 THEN {value} END) AS opening,
         max(CASE WHEN r_close = 1 THEN {value} END) AS closing,
         count(*) AS n_rows
  FROM (
    SELECT *, row_number() OVER (PARTITION BY start_time, {keys} ORDER BY {order}) AS r_open,
              row_number() OVER (PARTITION BY start_time, {keys}
                                 ORDER BY {', '.join(c.strip() + ' DESC' for c in order.split(','))})
                AS r_close
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMP '1970-01-01') AS start_time
          FROM {source}))
  GROUP BY start_time, {keys}"""


CHANGE = ("CAST(CASE WHEN CAST(opening AS DOUBLE) <> 0 "
          "THEN CAST(closing AS DOUBLE) / CAST(opening AS DOUBLE) - 1 END AS FLOAT)")

KEYED_QUOTES = f"""{FX_QUOTES},
keyed AS (SELECT * FROM fx_quotes
          WHERE time IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL),
w AS ({window_stats('keyed', 'from_currency, to_currency', 'exchange_rate',
                    'time, "timestamp", "partition", "offset"')})"""

FX_STATS_BATCH_SQL = f"""
WITH {KEYED_QUOTES}
SELECT start_time, end_time, from_currency, to_currency, max_value AS max_exchange_rate,
       min_value AS min_exchange_rate, {CHANGE} AS change
FROM w"""

FX_STATS_STREAM_SQL = f"""
WITH {KEYED_QUOTES}
SELECT start_time, end_time, from_currency, to_currency, max_value AS max_exchange_rate,
       min_value AS min_exchange_rate, {CHANGE} AS change
FROM w WHERE end_time <= (SELECT max(time) FROM keyed) - INTERVAL 15 MINUTE"""

FX_WINDOW_OPEN_CLOSE_SQL = f"""
WITH {KEYED_QUOTES}
SELECT from_currency, to_currency, start_time, opening AS opening_rate, closing AS closing_rate,
       n_rows AS n_quotes
FROM w"""

FX_WINDOW_ASSIGN_SQL = f"""
WITH {FX_QUOTES}
SELECT topic, "partition", "offset", from_currency, to_currency, time, exchange_rate,
       time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMP '1970-01-01') AS start_time,
       time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMP '1970-01-01') + INTERVAL 15 MINUTE
         AS end_time
FROM fx_quotes
WHERE time IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL"""

STOCK_WINDOW_STATS_SQL = f"""
WITH {STOCK_BARS},
writes AS (
  SELECT symbol, {utc('time')} AS time, value, volume, 0 AS w_rank,
         NULL::TIMESTAMP AS "timestamp", NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
  FROM stored_bars
  UNION ALL
  SELECT symbol, time, value, volume, 1, "timestamp", "partition", "offset"
  FROM stock_bars WHERE time IS NOT NULL),
merged AS ({latest('writes', 'symbol, time', 'value, volume',
                   'w_rank DESC, "timestamp" DESC, "partition" DESC, "offset" DESC')}),
w AS ({window_stats('merged', 'symbol', 'value', 'time')})
SELECT symbol, start_time, end_time, max_value, min_value, {CHANGE} AS change FROM w"""

INTRADAY_PARSED = f"""
intraday AS (
  SELECT poll_id, symbol, {utc('polled_at')} AS polled_at, body,
         {json_object('body')} AS j
  FROM intraday_polls),
intraday_judged AS (
  SELECT *, j IS NOT NULL AS parsed,
         CASE WHEN json_type(j, '$."Meta Data"') = 'OBJECT'
              THEN j ->> '$."Meta Data"."3. Last Refreshed"' END AS marker,
         json_type(j, '$."Time Series (5min)"') = 'OBJECT' AS has_series,
         coalesce(j ->> '$.Note', j ->> '$.Information', j ->> '$."Error Message"') AS notice
  FROM intraday),
intraday_valid AS (
  SELECT * FROM intraday_judged WHERE parsed AND marker IS NOT NULL AND has_series),
intraday_changed AS (
  SELECT *, marker <> coalesce(lag(marker) OVER (PARTITION BY symbol ORDER BY polled_at, poll_id),
                               '') AS accepted
  FROM intraday_valid)"""

INTRADAY_VALID_SQL = f"""
WITH {INTRADAY_PARSED}
SELECT poll_id, symbol, polled_at, marker FROM intraday_valid"""

INTRADAY_CHANGED_SNAPSHOTS_SQL = f"""
WITH {INTRADAY_PARSED}
SELECT poll_id, symbol, polled_at, marker FROM intraday_changed WHERE accepted"""

REJECTED_INTRADAY_SQL = f"""
WITH {INTRADAY_PARSED}
SELECT poll_id, symbol, polled_at,
       CASE WHEN NOT parsed THEN 'not_json' WHEN marker IS NULL THEN 'no_marker'
            ELSE 'no_series' END AS reason,
       notice
FROM intraday_judged WHERE NOT (parsed AND marker IS NOT NULL AND has_series)
UNION ALL
SELECT poll_id, symbol, polled_at, 'unchanged' AS reason, notice
FROM intraday_changed WHERE NOT accepted"""

INTRADAY_BARS = f"""{INTRADAY_PARSED},
entries AS (
  SELECT poll_id, symbol, polled_at, j,
         unnest(json_keys(j, '$."Time Series (5min)"')) AS bar_key
  FROM intraday_changed WHERE accepted),
bars AS (
  SELECT poll_id, bar_key, symbol, {utc_time('bar_key')} AS time,
         {float32("json_extract_string(j, '$.\"Time Series (5min)\".\"' || bar_key || '\".\"4. close\"')")}
           AS value,
         {int32("json_extract_string(j, '$.\"Time Series (5min)\".\"' || bar_key || '\".\"5. volume\"')")}
           AS volume,
         CAST(row_number() OVER (PARTITION BY poll_id ORDER BY bar_key) - 1 AS INTEGER) AS position,
         polled_at
  FROM entries)"""

INTRADAY_FLATTEN_SQL = f"""
WITH {INTRADAY_BARS}
SELECT poll_id, bar_key, symbol, time, value, volume FROM bars"""

INTRADAY_ORDERED_SQL = f"""
WITH {INTRADAY_BARS}
SELECT poll_id, position, bar_key, symbol, time, value, volume FROM bars"""

POLLS_TO_STOCK_TABLE_SQL = f"""
WITH {INTRADAY_BARS},
keyed AS (SELECT * FROM bars WHERE time IS NOT NULL)
{latest('keyed', 'symbol, time', 'value, volume',
        'polled_at DESC, poll_id DESC, position DESC')}"""

FX_PARSED = f"""
fx AS (
  SELECT poll_id, from_currency, to_currency, {utc('polled_at')} AS polled_at,
         {json_object('body')} AS j
  FROM fx_polls),
fx_judged AS (
  SELECT *, j IS NOT NULL AS parsed,
         coalesce(json_type(j, '$."Realtime Currency Exchange Rate"') = 'OBJECT', false)
           AS has_quote,
         coalesce(j ->> '$.Note', j ->> '$.Information', j ->> '$."Error Message"') AS notice
  FROM fx),
fx_quote AS (
  SELECT poll_id, polled_at,
         j ->> '$."Realtime Currency Exchange Rate"."1. From_Currency Code"' AS q_from,
         j ->> '$."Realtime Currency Exchange Rate"."3. To_Currency Code"' AS q_to,
         j ->> '$."Realtime Currency Exchange Rate"."5. Exchange Rate"' AS rate_text,
         j ->> '$."Realtime Currency Exchange Rate"."6. Last Refreshed"' AS refreshed_text
  FROM fx_judged WHERE has_quote),
fx_extracted AS (
  SELECT poll_id, polled_at, q_from AS from_currency, q_to AS to_currency,
         {utc_time('refreshed_text')} AS time, {float32('rate_text')} AS exchange_rate
  FROM fx_quote)"""

FX_VALID_SQL = f"""
WITH {FX_PARSED}
SELECT poll_id, from_currency, to_currency, polled_at FROM fx_judged WHERE has_quote"""

REJECTED_FX_SQL = f"""
WITH {FX_PARSED}
SELECT poll_id, from_currency, to_currency, polled_at,
       CASE WHEN NOT parsed THEN 'not_json' ELSE 'no_quote' END AS reason, notice
FROM fx_judged WHERE NOT has_quote"""

FX_QUOTE_EXTRACT_SQL = f"""
WITH {FX_PARSED}
SELECT poll_id, polled_at, from_currency, to_currency, time, exchange_rate FROM fx_extracted"""

POLLS_TO_FX_STATS_SQL = f"""
WITH {FX_PARSED},
keyed AS (SELECT * FROM fx_extracted
          WHERE time IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL),
w AS ({window_stats('keyed', 'from_currency, to_currency', 'exchange_rate',
                    'time, polled_at, poll_id')})
SELECT start_time, end_time, from_currency, to_currency, max_value AS max_exchange_rate,
       min_value AS min_exchange_rate, {CHANGE} AS change
FROM w"""

ARCHIVE_SYMBOL_READ_SQL = f"""
WITH chosen AS (
  SELECT symbol FROM bar_archive GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
lines AS (
  SELECT symbol, {json_object('line')} AS j FROM bar_archive
  WHERE symbol = (SELECT symbol FROM chosen))
SELECT symbol, {utc_time(field('j', 'time'))} AS time, {float32(field('j', 'value'))} AS value,
       {int32(field('j', 'volume'))} AS volume
FROM lines"""

ARCHIVE_ROUNDTRIP_SQL = f"""
WITH {STOCK_BARS},
chosen AS (SELECT symbol FROM stock_bars GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
SELECT symbol, time, value, volume FROM stock_bars WHERE symbol = (SELECT symbol FROM chosen)"""

STOCK_BARS_ONLY_SQL = f"""
WITH {STOCK_BARS}
SELECT symbol, time, value, volume FROM stock_bars"""

STOCK_BARS_WITH_TIME_SQL = STOCK_BARS_ONLY_SQL + " WHERE time IS NOT NULL"

STOCK_VALUE_IN_CURRENCIES_SQL = f"""
WITH merged_bars AS ({STOCK_UPSERT_MERGE_SQL}),
merged_rates AS ({FX_UPSERT_MERGE_SQL}),
usable AS (
  SELECT to_currency, time, exchange_rate FROM merged_rates
  WHERE from_currency = 'USD' AND exchange_rate > 0 AND isfinite(exchange_rate)),
valued AS (SELECT * FROM merged_bars CROSS JOIN (VALUES ('EUR'), ('RUB')) c(to_currency))
SELECT v.symbol, v.time, v.to_currency, v.value, u.exchange_rate, u.time AS rate_time,
       CAST(v.value AS DOUBLE) * CAST(u.exchange_rate AS DOUBLE) AS converted
FROM valued v ASOF LEFT JOIN usable u ON v.to_currency = u.to_currency AND v.time >= u.time"""

STOCK_BAR_GAPS_SQL = f"""
WITH merged_bars AS ({STOCK_UPSERT_MERGE_SQL}),
pairs AS (
  SELECT symbol, time AS before_time,
         lead(time) OVER (PARTITION BY symbol, CAST(time AS DATE) ORDER BY time) AS after_time
  FROM merged_bars)
SELECT symbol, before_time, after_time,
       len(generate_series(before_time + INTERVAL 5 MINUTE, after_time - INTERVAL 1 MICROSECOND,
                           INTERVAL 5 MINUTE)) AS missing_bars
FROM pairs WHERE after_time > before_time + INTERVAL 5 MINUTE"""

STOCK_TABLE_AUDIT_SQL = f"""
WITH rebuilt AS ({STOCK_TABLE_REBUILD_SQL}),
stored AS (SELECT symbol, {utc('time')} AS time, value, volume FROM stored_bars)
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.time, r.time) AS time,
       CASE WHEN s.symbol IS NULL THEN 'missing' WHEN r.symbol IS NULL THEN 'unlogged'
            ELSE 'stale' END AS status,
       s.value AS stored_value, s.volume AS stored_volume, r.value AS log_value, r.volume AS log_volume
FROM stored s FULL JOIN rebuilt r ON s.symbol = r.symbol AND s.time = r.time
WHERE s.symbol IS NULL OR r.symbol IS NULL
   OR s.value IS DISTINCT FROM r.value OR s.volume IS DISTINCT FROM r.volume"""

FEED_HEALTH_REPORT_SQL = f"""
WITH {STOCK_BARS}, {FX_QUOTES},
failed AS ({DECODE_FAILURES_SQL}), unkeyed AS ({UNKEYED_MESSAGES_SQL}),
events AS (
  SELECT symbol AS topic, "partition", "offset", time, false AS late FROM stock_bars
  UNION ALL
  SELECT topic, "partition", "offset", time, coalesce(time < "timestamp" - INTERVAL 15 MINUTE, false)
  FROM fx_quotes),
appended AS (
  SELECT topic, count(*) AS n, count(DISTINCT ("partition", "offset")) AS records,
         {utc('max("timestamp")')} AS last_append
  FROM feed_messages GROUP BY topic),
spans AS (
  SELECT topic, sum(missing) AS missing FROM (
    SELECT topic, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
    FROM feed_messages GROUP BY topic, "partition") GROUP BY topic),
timed AS (
  SELECT topic, max(time) AS last_event, count(DISTINCT ("partition", "offset")) FILTER (late) AS late
  FROM events GROUP BY topic)
SELECT t.topic, t.feed, coalesce(a.records, 0) AS records, coalesce(a.n - a.records, 0) AS copies,
       (SELECT count(*) FROM failed f WHERE f.topic = t.topic) AS failed,
       (SELECT count(*) FROM unkeyed u WHERE u.topic = t.topic) AS unkeyed,
       CAST(coalesce(s.missing, 0) AS BIGINT) AS missing_offsets, coalesce(e.late, 0) AS late,
       a.last_append, e.last_event
FROM feed_topics t LEFT JOIN appended a USING (topic) LEFT JOIN spans s USING (topic)
LEFT JOIN timed e USING (topic)"""

ARCHIVE_COMPACT_SQL = f"""
WITH lines AS (SELECT symbol, {json_object('line')} AS j FROM bar_archive),
bars AS (
  SELECT symbol, {utc_time(field('j', 'time'))} AS time, {float32(field('j', 'value'))} AS value,
         {int32(field('j', 'volume'))} AS volume
  FROM lines)
SELECT DISTINCT * FROM bars WHERE time IS NOT NULL"""

TOPIC_REPLAY_SINCE_SQL = f"""
WITH since AS (SELECT max("timestamp") - INTERVAL 24 HOUR AS t FROM feed_messages),
starts AS (
  SELECT topic, "partition", min("offset") AS start_offset FROM feed_messages
  WHERE "timestamp" >= (SELECT t FROM since) GROUP BY ALL)
SELECT m.topic, m."partition", m."offset", {utc('m."timestamp"')} AS "timestamp", m.value
FROM feed_messages m JOIN starts s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE m."offset" >= s.start_offset AND m.topic IN (SELECT topic FROM feed_topics)"""

RELAYED_TOPICS_SQL = """
SELECT topic, topic AS key, value, "partition" AS source_partition, "offset" AS source_offset
FROM feed_messages WHERE topic IN (SELECT topic FROM feed_topics)"""

FX_DAY_STATS_SLIDING_SQL = f"""
WITH {KEYED_QUOTES},
each AS (
  SELECT keyed.*, time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMP '1970-01-01')
                  - INTERVAL 15 MINUTE * i AS start_time
  FROM keyed, range(96) AS back(i)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_time, from_currency, to_currency
                               ORDER BY time, "timestamp", "partition", "offset") AS r_open,
            row_number() OVER (PARTITION BY start_time, from_currency, to_currency
                               ORDER BY time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS r_close
  FROM each),
day AS (
  SELECT start_time, from_currency, to_currency, max(exchange_rate) AS max_exchange_rate,
         min(exchange_rate) AS min_exchange_rate, count(*) AS quotes,
         max(CASE WHEN r_open = 1 THEN exchange_rate END) AS opening,
         max(CASE WHEN r_close = 1 THEN exchange_rate END) AS closing
  FROM ranked GROUP BY ALL)
SELECT start_time, start_time + INTERVAL 24 HOUR AS end_time, from_currency, to_currency,
       max_exchange_rate, min_exchange_rate, {CHANGE} AS change, quotes
FROM day"""

FX_QUOTE_SESSIONS_SQL = f"""
WITH {KEYED_QUOTES},
steps AS (
  SELECT *, CASE WHEN time - lag(time) OVER pair > INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS begins
  FROM keyed WINDOW pair AS (PARTITION BY from_currency, to_currency ORDER BY time)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY from_currency, to_currency ORDER BY time) AS session FROM steps)
SELECT from_currency, to_currency, min(time) AS start_time, max(time) AS end_time, count(*) AS quotes
FROM numbered GROUP BY from_currency, to_currency, session"""

FX_CROSS_RATES_SQL = f"""
WITH {KEYED_QUOTES},
rates AS (SELECT start_time, from_currency AS f, to_currency AS t, closing AS rate FROM w WHERE closing > 0)
SELECT ab.start_time, ab.f AS from_currency, ab.t AS via_currency, bc.t AS to_currency, ac.rate AS direct_rate,
       CAST(ab.rate AS DOUBLE) * CAST(bc.rate AS DOUBLE) AS cross_rate,
       CAST(ab.rate AS DOUBLE) * CAST(bc.rate AS DOUBLE) > CAST(ac.rate AS DOUBLE) AS better
FROM rates ab JOIN rates bc ON bc.start_time = ab.start_time AND bc.f = ab.t
JOIN rates ac ON ac.start_time = ab.start_time AND ac.f = ab.f AND ac.t = bc.t
WHERE ab.f <> ab.t AND bc.f <> bc.t AND ac.f <> ac.t"""

STOCK_VOLUME_REPORT_SQL = f"""
WITH bars AS ({STOCK_UPSERT_MERGE_SQL})
SELECT symbol, CAST(time AS DATE) AS day, CAST(hour(time) AS INTEGER) AS hour, count(*) AS bars,
       CAST(sum(volume) AS BIGINT) AS volume, sum(CAST(value AS DOUBLE) * volume) AS turnover
FROM bars
GROUP BY GROUPING SETS ((symbol, CAST(time AS DATE), CAST(hour(time) AS INTEGER)), (symbol, CAST(time AS DATE)),
                        (symbol), (CAST(time AS DATE), CAST(hour(time) AS INTEGER)), (CAST(time AS DATE)), ())"""

STOCK_DAY_MOVERS_SQL = f"""
WITH bars AS ({STOCK_UPSERT_MERGE_SQL}),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, CAST(time AS DATE) ORDER BY time) AS first,
            row_number() OVER (PARTITION BY symbol, CAST(time AS DATE) ORDER BY time DESC) AS last
  FROM bars),
daily AS (
  SELECT symbol, CAST(time AS DATE) AS day, max(CASE WHEN first = 1 THEN value END) AS opening,
         max(CASE WHEN last = 1 THEN value END) AS closing
  FROM ends GROUP BY ALL),
moved AS (
  SELECT *, CAST(closing AS DOUBLE) / CAST(opening AS DOUBLE) - 1 AS change FROM daily WHERE opening <> 0),
ranked AS (
  SELECT day, CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction, symbol, opening, closing, change,
         row_number() OVER (PARTITION BY day, change > 0 ORDER BY abs(change) DESC, symbol) AS rank
  FROM moved WHERE isfinite(change) AND change <> 0)
SELECT * FROM ranked WHERE rank <= 10"""

STOCK_VALUE_STREAM_SQL = f"""
WITH {STOCK_BARS}, {FX_QUOTES},
followed AS (SELECT * FROM (VALUES ('EUR'), ('RUB')) AS c(to_currency)),
bars AS (SELECT stock_bars.*, to_currency FROM stock_bars, followed WHERE time IS NOT NULL),
quotes AS (
  SELECT DISTINCT to_currency, exchange_rate, "timestamp" AS quoted_at, "partition" AS p, "offset" AS o, topic
  FROM fx_quotes WHERE from_currency = 'USD' AND to_currency IN ('EUR', 'RUB') AND exchange_rate > 0),
found AS (
  SELECT m."timestamp" AS published_at, m.to_currency, exchange_rate, quoted_at
  FROM (SELECT DISTINCT "timestamp", to_currency FROM bars) m
  JOIN quotes q ON q.to_currency = m.to_currency AND quoted_at < m."timestamp"
               AND quoted_at >= m."timestamp" - INTERVAL 15 MINUTE
  QUALIFY row_number() OVER (PARTITION BY m."timestamp", m.to_currency
                             ORDER BY quoted_at DESC, p DESC, o DESC, topic DESC) = 1)
SELECT symbol, time, "partition", "offset", b."timestamp" AS published_at, b.to_currency, value, exchange_rate,
       quoted_at, CAST(value AS DOUBLE) * CAST(exchange_rate AS DOUBLE) AS converted
FROM bars b LEFT JOIN found f ON f.published_at = b."timestamp" AND f.to_currency = b.to_currency"""

CANDLE_FIELD = "json_extract_string(j, '$.\"Time Series (5min)\".\"' || bar_key || '\".\"{}\"')"

POLLS_TO_DAILY_CANDLES_SQL = f"""
WITH {INTRADAY_BARS},
priced AS (
  SELECT b.*, {float32(CANDLE_FIELD.format('1. open'))} AS open, {float32(CANDLE_FIELD.format('2. high'))} AS high,
         {float32(CANDLE_FIELD.format('3. low'))} AS low
  FROM bars b JOIN (SELECT poll_id, j FROM intraday_changed) USING (poll_id) WHERE time IS NOT NULL),
last_bars AS ({latest('priced', 'symbol, time', 'open, high, low, value, volume',
                      'polled_at DESC, poll_id DESC, position DESC')}),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, CAST(time AS DATE) ORDER BY time) AS first,
            row_number() OVER (PARTITION BY symbol, CAST(time AS DATE) ORDER BY time DESC) AS last
  FROM last_bars)
SELECT symbol, CAST(time AS DATE) AS day, max(CASE WHEN first = 1 THEN open END) AS open, max(high) AS high,
       min(low) AS low, max(CASE WHEN last = 1 THEN value END) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS bars
FROM ends GROUP BY ALL"""

STOCK_HISTORY_SERVE_SQL = f"""
WITH speed AS ({STOCK_TABLE_REBUILD_SQL}),
batch AS (
  SELECT * FROM ({ARCHIVE_COMPACT_SQL})
  QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY volume DESC NULLS LAST, value DESC NULLS LAST) = 1)
SELECT *, 'speed' AS layer FROM speed
UNION ALL
SELECT *, 'batch' FROM batch WHERE (symbol, time) NOT IN (SELECT (symbol, time) FROM speed)"""

STOCK_TREND_AVERAGES_SQL = f"""
WITH RECURSIVE bars AS ({STOCK_UPSERT_MERGE_SQL}),
numbered AS (
  SELECT *, coalesce(value > 0 AND isfinite(value), false) AS usable,
         row_number() OVER (PARTITION BY symbol ORDER BY time) AS n FROM bars),
averaged AS (
  SELECT symbol, time, value, n, CASE WHEN usable THEN CAST(value AS DOUBLE) END AS fast,
         CASE WHEN usable THEN CAST(value AS DOUBLE) END AS slow
  FROM numbered WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.time, b.value, b.n,
         CASE WHEN usable THEN coalesce(b.value * 2::DOUBLE / 13 + fast * 11::DOUBLE / 13, b.value) ELSE fast END,
         CASE WHEN usable THEN coalesce(b.value * 2::DOUBLE / 27 + slow * 25::DOUBLE / 27, b.value) ELSE slow END
  FROM averaged a JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + 1)
SELECT symbol, time, value, fast, slow FROM averaged"""

STOCK_CORRELATIONS_SQL = f"""
WITH bars AS (SELECT symbol, time, CAST(value AS DOUBLE) AS value FROM ({STOCK_UPSERT_MERGE_SQL})
              WHERE value > 0 AND isfinite(value)),
returns AS (
  SELECT b.symbol, b.time, b.value / e.value - 1 AS change
  FROM bars b JOIN bars e ON e.symbol = b.symbol AND e.time = b.time - INTERVAL 5 MINUTE)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.time = b.time AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2"""

ORACLES = {
    "polls_to_daily_candles": POLLS_TO_DAILY_CANDLES_SQL,
    "stock_history_serve": STOCK_HISTORY_SERVE_SQL,
    "stock_trend_averages": STOCK_TREND_AVERAGES_SQL,
    "stock_correlations": STOCK_CORRELATIONS_SQL,
    "stock_value_stream": STOCK_VALUE_STREAM_SQL,
    "fx_day_stats_sliding": FX_DAY_STATS_SLIDING_SQL,
    "fx_quote_sessions": FX_QUOTE_SESSIONS_SQL,
    "fx_cross_rates": FX_CROSS_RATES_SQL,
    "stock_volume_report": STOCK_VOLUME_REPORT_SQL,
    "stock_day_movers": STOCK_DAY_MOVERS_SQL,
    "stock_decode": STOCK_DECODE_SQL,
    "fx_decode": FX_DECODE_SQL,
    "decode_failures": DECODE_FAILURES_SQL,
    "unkeyed_messages": UNKEYED_MESSAGES_SQL,
    "stock_table_rebuild": STOCK_TABLE_REBUILD_SQL,
    "fx_table_rebuild": FX_TABLE_REBUILD_SQL,
    "stock_upsert_merge": STOCK_UPSERT_MERGE_SQL,
    "fx_upsert_merge": FX_UPSERT_MERGE_SQL,
    "fx_stats_batch": FX_STATS_BATCH_SQL,
    "fx_window_open_close": FX_WINDOW_OPEN_CLOSE_SQL,
    "fx_window_assign": FX_WINDOW_ASSIGN_SQL,
    "stock_window_stats": STOCK_WINDOW_STATS_SQL,
    "intraday_valid": INTRADAY_VALID_SQL,
    "intraday_changed_snapshots": INTRADAY_CHANGED_SNAPSHOTS_SQL,
    "rejected_intraday": REJECTED_INTRADAY_SQL,
    "intraday_flatten": INTRADAY_FLATTEN_SQL,
    "intraday_ordered": INTRADAY_ORDERED_SQL,
    "polls_to_stock_table": POLLS_TO_STOCK_TABLE_SQL,
    "fx_valid": FX_VALID_SQL,
    "rejected_fx": REJECTED_FX_SQL,
    "fx_quote_extract": FX_QUOTE_EXTRACT_SQL,
    "polls_to_fx_stats": POLLS_TO_FX_STATS_SQL,
    "archive_symbol_read": ARCHIVE_SYMBOL_READ_SQL,
    "archive_roundtrip": ARCHIVE_ROUNDTRIP_SQL,
    "stock_value_in_currencies": STOCK_VALUE_IN_CURRENCIES_SQL,
    "stock_bar_gaps": STOCK_BAR_GAPS_SQL,
    "stock_table_audit": STOCK_TABLE_AUDIT_SQL,
    "feed_health_report": FEED_HEALTH_REPORT_SQL,
    "archive_compact": ARCHIVE_COMPACT_SQL,
}
