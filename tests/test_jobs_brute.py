"""Jobs without a SQL statement, checked against plain-Python versions or round trips."""

import glob
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.plans import polls

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _py_object(raw):
    """The JSON object in ``raw`` (bytes or text), or None."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8") if isinstance(raw, bytes) else raw
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _same_field(text, value):
    if value is None:
        return text is None
    if isinstance(value, str):
        return text == value
    if isinstance(value, bool):
        return text == json.dumps(value)
    if isinstance(value, (int, float)):
        return text is not None and float(text) == float(value)
    return text is not None and json.loads(text) == value


def test_intraday_parse_matches_python_json(spark, tables):
    raw = {r["poll_id"]: _py_object(r["body"])
           for r in pq.read_table(f"{tables}/intraday_polls.parquet").to_pylist()}
    for r in polls.intraday_response_parse(spark, tables).collect():
        obj = raw[r.poll_id]
        assert r.parsed == (obj is not None)
        meta = obj.get("Meta Data") if obj else None
        marker = meta.get("3. Last Refreshed") if isinstance(meta, dict) else None
        assert r.marker == marker
        series = obj.get("Time Series (5min)") if obj else None
        if not isinstance(series, dict):
            assert r.bars is None
            continue
        assert set(r.bars) == set(series)
        for key, bar in series.items():
            assert (r.bars[key].close, r.bars[key].volume) == (bar.get("4. close"),
                                                              bar.get("5. volume"))


def test_fx_parse_matches_python_json(spark, tables):
    raw = {r["poll_id"]: _py_object(r["body"])
           for r in pq.read_table(f"{tables}/fx_polls.parquet").to_pylist()}
    for r in polls.fx_response_parse(spark, tables).collect():
        obj = raw[r.poll_id]
        quote = obj.get("Realtime Currency Exchange Rate") if obj else None
        assert r.parsed == (obj is not None)
        assert r.has_quote == isinstance(quote, dict)
        q = quote if isinstance(quote, dict) else {}
        assert (r.from_code, r.to_code, r.rate_text, r.refreshed_text) == (
            q.get("1. From_Currency Code"), q.get("3. To_Currency Code"),
            q.get("5. Exchange Rate"), q.get("6. Last Refreshed"))


def _stock_messages(spark, tables):
    return polls.stock_message_encode(spark, tables)


def test_stock_messages_decode_to_their_bars_and_number_in_publish_order(spark, tables):
    msgs = _stock_messages(spark, tables)
    ordered = polls.intraday_ordered(spark, tables)
    joined = msgs.withColumnRenamed("value", "payload").join(ordered, ["poll_id", "position"])
    for r in joined.collect():
        payload = json.loads(r.payload)
        assert r.topic == r.key == r.symbol
        assert payload.get("Value") == (None if r.value is None else pytest.approx(r.value))
        assert payload.get("Volume") == r.volume
        assert payload.get("Timestamp") == (
            None if r.time is None else r.time.strftime("%Y-%m-%d %H:%M:%S.000"))
    accepted = polls.intraday_changed_snapshots(spark, tables).select("poll_id", "polled_at")
    w = Window.partitionBy("topic").orderBy("polled_at", "poll_id", "position")
    check = (msgs.join(accepted, "poll_id")
             .withColumn("rank", F.row_number().over(w) - 1)
             .where(F.col("rank") != F.col("seq")))
    assert check.count() == 0
    assert msgs.count() == ordered.count()


def test_fx_messages_number_per_topic_in_poll_order(spark, tables):
    msgs = polls.fx_message_encode(spark, tables)
    quotes = polls.fx_quote_extract(spark, tables)
    valid = polls.fx_valid(spark, tables)
    joined = msgs.join(quotes, "poll_id").join(valid.select("poll_id", "from_currency",
                                                            "to_currency")
                                               .withColumnRenamed("from_currency", "rf")
                                               .withColumnRenamed("to_currency", "rt"), "poll_id")
    for r in joined.collect():
        assert r.topic == r.key == f"{r.rf}_and_{r.rt}"
        payload = json.loads(r.value)
        assert payload.get("From Currency Code") == r.from_currency
        assert payload.get("To Currency Code") == r.to_currency
    w = Window.partitionBy("topic").orderBy("polled_at", "poll_id")
    check = (msgs.join(quotes.select("poll_id", "polled_at"), "poll_id")
             .withColumn("rank", F.row_number().over(w) - 1)
             .where(F.col("rank") != F.col("seq")))
    assert check.count() == 0


def _messages(df, with_position):
    cols = ["topic", "key", "poll_id", "seq"] + (["position"] if with_position else [])
    return Counter((tuple(r[c] for c in cols), json.dumps(json.loads(r.value), sort_keys=True))
                   for r in df.collect())
