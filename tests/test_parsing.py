"""Lenient readers of feed text: times, numbers and JSON objects."""

import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions import json_field_map, to_float32, to_int32, to_utc_timestamp


def _one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {kind}")
    return [r.out for r in df.select(fn(F.col("s")).alias("out")).collect()]


def test_times_in_iso_forms_parse_as_utc(spark):
    got = _one_column(spark, [
        "2024-01-01 10:00:00", "2024-01-01T10:00:00.5Z", "2024-01-01", "2024-01-01 10:00:00.000",
        "2024-01-01T11:00:00+01:00", "2024-01-01 10:00",
    ], to_utc_timestamp)
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 0, 500000),
                   dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 10),
                   dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10)]


def test_times_outside_iso_are_null(spark):
    got = _one_column(spark, ["2024", "2024-01", "2024-1-1 1:2:3", " 2024-01-01", "abc", "", None,
                              "2024-13-01"], to_utc_timestamp)
    assert got == [None] * 8


def test_time_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-01 10:00:00",)], "s string")
        micros = df.select(F.unix_micros(to_utc_timestamp(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_float_reads_numbers_and_quoted_numbers_only(spark):
    got = _one_column(spark, ["141.5", "1.5e3", "-2", ".5", "n/a", "", "-", "None", "NaN",
                              "Infinity", "0x10", "1,000", None, "1e39", "-4e38"], to_float32)
    assert got == [141.5, 1500.0, -2.0, 0.5] + [None] * 11


def test_int_rejects_fraction_exponent_and_overflow(spark):
    got = _one_column(spark, ["1200", "-3", "12.5", "2.0", "1.5e3", "3000000000", "abc", ""],
                      to_int32)
    assert got == [1200, -3, None, None, None, None, None, None]


def test_field_map_of_objects_only(spark):
    # Made-up payloads for the test: valid, truncated, an HTML error page,
    # invalid UTF-8 bytes, a JSON array, NULL and an empty object.
    values = [b'{"a": 1, "b": "x", "c": null, "d": {"e": [1, 2]}}', b'{"a": 1, "b"',
              b"<html><body>502 Bad Gateway \xc3\xa9</body></html>", b'{"a": "\xff\xfe"}',
              b"[1, 2]", None, b"{}"]
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [r.m for r in df.select(json_field_map(F.col("v").cast("string")).alias("m")).collect()]
    assert got[0] == {"a": "1", "b": "x", "c": None, "d": '{"e":[1,2]}'}
    assert got[1:6] == [None] * 5
    assert got[6] == {}


# Made up to test what counts as one whole object.
NOT_ONE_OBJECT = ['{"a":1} x}', '{"a":1}}', '{"a":1}{"b":2}', "{'a':1}", '{"a":1},{"b":2}', '[{"a":1}]', '{"a":NaN}',
                  "null", "", " ", None, '{"a":1', '{"a":1}]', '{"a":1}] x', '{"a":1}],[{"b":2}', '{"a":1},{"check":"1"}]',
                  '{"a":1},', '{"a":[1', '{"a":"', '{"a":1}],"check":[{"b":2}', '{"a":{"b":1}', '{"a":1} 2', '"a"', "1"]


def test_only_one_whole_object_is_read(spark):
    whole = ['{"a":1}\n', '\t{"a":1} ', '{"a":1}']
    assert _one_column(spark, whole, json_field_map) == [{"a": "1"}] * 3
    assert _one_column(spark, NOT_ONE_OBJECT, json_field_map) == [None] * len(NOT_ONE_OBJECT)


def test_a_trailing_line_break_spoils_times_and_numbers(spark):
    for text, read in (("2024-01-01 10:00:00\n", to_utc_timestamp), ("1.5\n", to_float32), ("7\n", to_int32)):
        assert _one_column(spark, [text], read) == [None]


def test_responses_and_archive_lines_with_text_after_the_object_are_refused(spark):
    from quotelake.operators.responses import parse_fx_responses
    from quotelake.sources.archive import parse_archive_lines

    # Made-up bodies and lines: a whole object, then ones with text after it.
    quote = '{"Realtime Currency Exchange Rate":{"5. Exchange Rate":"1.5"}}'
    bodies = spark.createDataFrame([(i, "USD", "EUR", quote + tail) for i, tail in enumerate(["", "]", "] x", "],[{}"])],
                                   "poll_id long, from_currency string, to_currency string, body string")
    parsed = parse_fx_responses(bodies.withColumn("polled_at", F.timestamp_seconds("poll_id"))).orderBy("poll_id")
    assert [(r.parsed, r.rate_text) for r in parsed.collect()] == [(True, "1.5")] + [(False, None)] * 3
    lines = spark.createDataFrame([("IBM", line) for line in (
        '{"value":1.5,"volume":2}', '{"value":1.5,"volume":2}]', '{"value":1e39,"volume":2}')], "symbol string, line string")
    assert [(r.value, r.volume) for r in parse_archive_lines(lines).collect()] == [(1.5, 2), (None, None), (None, 2)]
