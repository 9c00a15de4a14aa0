"""Raw responses: validity, freshness, rejections, flattening and FX quotes."""

import datetime as dt
import json

import numpy as np

from pyspark.sql import functions as F

from quotelake.operators import responses as R
from quotelake.operators.encode import snapshot_publish_base

T0 = dt.datetime(2024, 1, 2, 10, 0)


def _snapshot(marker, bars):
    return json.dumps({"Meta Data": {"3. Last Refreshed": marker},
                       "Time Series (5min)": {k: {"1. open": "1", "4. close": c, "5. volume": v}
                                              for k, c, v in bars}})


def _polls(spark, bodies, symbol="IBM"):
    rows = [(i + 1, symbol, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "poll_id long, symbol string, polled_at timestamp, body string")


def test_freshness_accepts_changes_not_novelty(spark):
    bars = [("2024-01-02 10:00:00", "1.0", "5")]
    # Markers A, A, missing, A, B, A as in a poll sequence.
    polls = _polls(spark, [_snapshot("A", bars), _snapshot("A", bars),
                           json.dumps({"Meta Data": {}, "Time Series (5min)": {}}),
                           _snapshot("A", bars), _snapshot("B", bars), _snapshot("A", bars)])
    parsed = R.parse_intraday_responses(polls)
    judged = R.changed_snapshots(R.valid_intraday(parsed))
    assert sorted(r.poll_id for r in judged.where("accepted").collect()) == [1, 5, 6]
    rejected = {r.poll_id: r.reason for r in R.rejected_intraday(parsed, judged).collect()}
    assert rejected == {2: "unchanged", 3: "no_marker", 4: "unchanged"}


def test_freshness_is_per_symbol_and_crosses_buckets(spark):
    rows = [(1, "A", T0, _snapshot("m1", [])), (2, "B", T0, _snapshot("m1", [])),
            (3, "A", T0 + dt.timedelta(hours=5), _snapshot("m1", [])),
            (4, "A", T0 + dt.timedelta(days=2), _snapshot("m2", []))]
    polls = spark.createDataFrame(rows, "poll_id long, symbol string, polled_at timestamp, body string")
    judged = R.changed_snapshots(R.valid_intraday(R.parse_intraday_responses(polls)),
                                 bucket_seconds=60)
    assert sorted(r.poll_id for r in judged.where("accepted").collect()) == [1, 2, 4]


def test_rejection_reasons_and_notices(spark):
    # Made-up quota notice, error message, truncated and HTML bodies.
    polls = _polls(spark, [
        '{"Note": "Request quota reached"}',
        '{"Error Message": "Invalid API call"}',
        '{"Meta Data": {"3. Last Refreshed": "x"}, "Time Ser',
        "<html><body>busy</body></html>",
        '{"Meta Data": {"3. Last Refreshed": "x"}}',
        '{"Meta Data": "x", "Time Series (5min)": {}}',
        '{"Meta Data": {"3. Last Refreshed": "x"}, "Time Series (5min)": {}}',
    ])
    parsed = R.parse_intraday_responses(polls)
    judged = R.changed_snapshots(R.valid_intraday(parsed))
    got = {r.poll_id: (r.reason, r.notice) for r in R.rejected_intraday(parsed, judged).collect()}
    assert got == {1: ("no_marker", "Request quota reached"), 2: ("no_marker", "Invalid API call"),
                   3: ("not_json", None), 4: ("not_json", None), 5: ("no_series", None),
                   6: ("no_marker", None)}
    assert [r.poll_id for r in judged.where("accepted").collect()] == [7]


def test_flatten_orders_bars_oldest_first_whatever_the_listing(spark):
    shuffled = [("2024-01-02 10:05:00", "2.0", "20"), ("2024-01-02 10:00:00", "1.0", "10"),
                ("2024-01-02 10:10:00", "", "1.5e3")]
    polls = _polls(spark, [_snapshot("2024-01-02 10:10:00", shuffled)])
    accepted = R.changed_snapshots(R.valid_intraday(R.parse_intraday_responses(polls)))
    bars = R.flatten_bars(accepted.where("accepted"))
    got = [(r.position, r.bar_key, r.value, r.volume) for r in bars.orderBy("position").collect()]
    assert got == [(0, "2024-01-02 10:00:00", 1.0, 10), (1, "2024-01-02 10:05:00", 2.0, 20),
                   (2, "2024-01-02 10:10:00", None, None)]


def test_publish_base_counts_earlier_bars_of_the_symbol(spark):
    polls = _polls(spark, [_snapshot("A", [("2024-01-02 10:00:00", "1", "1")] * 1),
                           _snapshot("B", [("2024-01-02 10:00:00", "1", "1"),
                                           ("2024-01-02 10:05:00", "1", "1")]),
                           _snapshot("C", [])])
    judged = R.changed_snapshots(R.valid_intraday(R.parse_intraday_responses(polls)))
    base = snapshot_publish_base(judged.where("accepted"))
    assert sorted((r.poll_id, r.seq_base) for r in base.collect()) == [(1, 0), (2, 1), (3, 3)]


def test_fx_quote_parse_and_rejects(spark):
    rows = [
        (1, "USD", "EUR", T0, json.dumps({"Realtime Currency Exchange Rate": {
            "1. From_Currency Code": "usd", "3. To_Currency Code": "EUR",
            "5. Exchange Rate": "0.91250000", "6. Last Refreshed": "2024-01-02 10:00:03"}})),
        (2, "USD", "EUR", T0, json.dumps({"Realtime Currency Exchange Rate": {
            "1. From_Currency Code": "USD", "3. To_Currency Code": "EUR",
            "5. Exchange Rate": "None"}})),
        (3, "USD", "EUR", T0, '{"Information": "Thank you for using the service"}'),
        (4, "USD", "EUR", T0, '{"Realtime Currency Exchange Rate": {"1. From'),
    ]
    polls = spark.createDataFrame(rows, "poll_id long, from_currency string, to_currency string, "
                                        "polled_at timestamp, body string")
    parsed = R.parse_fx_responses(polls)
    quotes = {r.poll_id: (r.from_currency, r.to_currency, r.time, r.exchange_rate)
              for r in R.extract_fx_quotes(R.valid_fx(parsed)).collect()}
    assert quotes == {1: ("usd", "EUR", dt.datetime(2024, 1, 2, 10, 0, 3), float(np.float32(0.9125))),
                      2: ("USD", "EUR", None, None)}
    rejected = {r.poll_id: (r.reason, r.notice) for r in R.rejected_fx(parsed).collect()}
    assert rejected == {3: ("no_quote", "Thank you for using the service"), 4: ("not_json", None)}
    assert parsed.where(F.col("poll_id") == 1).first().rate_text == "0.91250000"
