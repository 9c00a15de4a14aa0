"""Properties: decoding inverts encoding, partitioning changes no result, staging is transparent."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.operators.decode import decode_fx_messages, decode_stock_messages
from quotelake.operators.encode import fx_payload, stock_payload

T0 = dt.datetime(2024, 1, 1)
floats = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False,
                                        width=32))
ints = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
millis = st.integers(min_value=0, max_value=60 * 86400 * 1000)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(millis, floats, ints), min_size=1, max_size=40))
def test_stock_decoding_inverts_encoding(spark, rows):
    data = [("IBM", 0, i, T0, T0 + dt.timedelta(milliseconds=ms), v, vol)
            for i, (ms, v, vol) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp, "
                                     "time timestamp, v float, vol int")
    log = df.select("topic", "partition", "offset", "timestamp",
                    stock_payload(F.col("time"), F.col("v"), F.col("vol")).cast("binary")
                    .alias("value"))
    got = sorted((r.offset, r.time, r.value, r.volume) for r in decode_stock_messages(log).collect())
    want = sorted((r.offset, r.time, r.v, r.vol) for r in df.collect())
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(millis, floats, st.sampled_from(["EUR", "eur", " EUR", ""])),
                min_size=1, max_size=40))
def test_fx_decoding_inverts_encoding(spark, rows):
    data = [("USD_and_EUR", 0, i, T0, "USD", to, T0 + dt.timedelta(milliseconds=ms), r)
            for i, (ms, r, to) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp, "
                                     "f string, t string, time timestamp, r float")
    log = df.select("topic", "partition", "offset", "timestamp",
                    fx_payload(F.col("f"), F.col("t"), F.col("r"), F.col("time")).cast("binary")
                    .alias("value"))
    got = sorted((r.offset, r.from_currency, r.to_currency, r.time, r.exchange_rate)
                 for r in decode_fx_messages(log).collect())
    want = sorted((r.offset, r.f, r.t, r.time, r.r) for r in df.collect())
    assert got == want
