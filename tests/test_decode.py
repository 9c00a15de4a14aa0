"""Decoding stock and FX messages, failure reports and the quarantine."""

import datetime as dt

from pyspark.sql import functions as F

from quotelake.operators.decode import (
    decode_failures,
    decode_fx_messages,
    decode_stock_messages,
    split_unkeyed,
    unkeyed_report,
)

T0 = dt.datetime(2024, 1, 2, 10, 0)


def _log(spark, topic, payloads):
    rows = [(topic, 0, i, T0 + dt.timedelta(seconds=i), 0, None,
             p.encode() if isinstance(p, str) else p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, "
              "timestamp_type int, key binary, value binary")


def test_stock_payload_cases(spark):
    # Made-up payloads for the test, some deliberately broken or mistyped.
    log = _log(spark, "IBM", [
        '{"Timestamp": "2024-01-02 10:00:00.000", "Value": 140.25, "Volume": 1200}',
        '{bad',
        '{"Timestamp": "2024-01-02 10:05:00", "Value": 1.0, "volume": 5}',
        '{"Timestamp": "2024-01-02T10:10:00Z", "Value": "2.5", "Volume": "2"}',
        '{"Timestamp": "2024-01-02", "Value": "abc", "Volume": 12.5}',
        '{"Timestamp": "2024-01-02 10:15:00", "Value": 3, "Volume": 3000000000, "Extra": 1}',
        None,
    ])
    got = [tuple(r) for r in decode_stock_messages(log)
           .select("symbol", "time", "value", "volume").orderBy("offset").collect()]
    assert got == [
        ("IBM", T0, 140.25, 1200),
        ("IBM", None, None, None),
        ("IBM", dt.datetime(2024, 1, 2, 10, 5), 1.0, None),
        ("IBM", dt.datetime(2024, 1, 2, 10, 10), 2.5, 2),
        ("IBM", dt.datetime(2024, 1, 2), None, None),
        ("IBM", dt.datetime(2024, 1, 2, 10, 15), 3.0, None),
        ("IBM", None, None, None),
    ]


def test_stock_failures_name_missing_and_bad_keys(spark):
    # Made-up payloads: one truncated, one with a wrong-case key, one without a time.
    log = _log(spark, "IBM", [
        '{"Timestamp": "2024-01-02 10:00:00.000", "Value": 140.25, "Volume": 1200}',
        '{bad',
        '{"Timestamp": "2024-01-02 10:05:00", "Value": null, "volume": 5}',
        '{"Value": "n/a", "Volume": 1}',
    ])
    got = {r.offset: (r.feed, r.not_json, r.missing, r.bad)
           for r in decode_failures(log.unionByName(log).withColumn("feed", F.lit("stock"))).collect()}
    assert got == {1: ("stock", True, [], []),
                   2: ("stock", False, ["Volume"], ["Value"]),
                   3: ("stock", False, ["Timestamp"], ["Value"])}


def test_fx_codes_are_kept_as_sent(spark):
    log = _log(spark, "USD_and_EUR", [
        '{"From Currency Code": "usd", "To Currency Code": " EUR", "Exchange Rate": 0, '
        '"Last Refreshed": "2024-01-02 10:00:03.000"}',
        '{"From Currency Code": "USD", "To Currency Code": "", "Exchange Rate": "0.91"}',
    ])
    got = [tuple(r) for r in decode_fx_messages(log).orderBy("offset")
           .select("from_currency", "to_currency", "time", "exchange_rate").collect()]
    assert got[0] == ("usd", " EUR", dt.datetime(2024, 1, 2, 10, 0, 3), 0.0)
    assert got[1][:2] == ("USD", "") and got[1][2] is None
    failures = decode_failures(log.withColumn("feed", F.lit("fx"))).collect()
    assert [(r.offset, r.missing, r.bad) for r in failures] == [(1, ["Last Refreshed"], [])]


def test_quarantine_reason_is_first_null_key_column(spark):
    log = _log(spark, "USD_and_EUR", [
        '{"From Currency Code": "USD", "To Currency Code": "EUR", "Exchange Rate": 1}',
        '{"To Currency Code": "EUR", "Last Refreshed": "2024-01-02 10:00:00"}',
        '{"From Currency Code": "USD", "Last Refreshed": "2024-01-02 10:00:00"}',
        '{"From Currency Code": "", "To Currency Code": "", "Last Refreshed": "2024-01-02"}',
    ])
    keyed, unkeyed = split_unkeyed(decode_fx_messages(log),
                                   ("from_currency", "to_currency", "time"))
    report = unkeyed_report(unkeyed, "fx", ["time", "from_currency", "to_currency"])
    assert sorted((r.offset, r.reason) for r in report.collect()) == [
        (0, "time"), (1, "from_currency"), (2, "to_currency")]
    assert [r.offset for r in keyed.collect()] == [3]
