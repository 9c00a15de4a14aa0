"""The served bar history and the daily candles, on lines and polls made up for the tests."""

import datetime as dt
import json

from quotelake.plans.archive import archived_bars, served_bars
from quotelake.plans.polls import write_daily_candles

D = dt.datetime(2024, 1, 2)


def test_speed_view_wins_and_the_fullest_archived_line_counts(spark):
    def line(day, **fields):
        return ("IBM", json.dumps({"time": f"2024-01-0{day} 00:00:00.000", **fields}))

    lines = [line(2, value=1.0, volume=10), line(2, value=2.0, volume=30), line(2, value=3.0, volume=20),
             line(3, value=5.0, volume=7), line(3, volume=7), line(3, value=9.0), line(4, value=1.0), ("IBM", "{"),
             ("IBM", None)]
    batch = archived_bars(spark.createDataFrame(lines, "symbol string, line string"))
    speed = spark.createDataFrame([("IBM", D, None, None), ("ibm", D, 4.0, 1)],
                                  "symbol string, time timestamp, value float, volume int")
    got = sorted((r.symbol, r.time.day, r.value, r.volume, r.layer) for r in served_bars(batch, speed).collect())
    assert got == [("IBM", 2, None, None, "speed"), ("IBM", 3, 5.0, 7, "batch"), ("IBM", 4, 1.0, None, "batch"),
                   ("ibm", 2, 4.0, 1, "speed")]


def test_candles_use_each_bars_last_revision(spark, scratch):
    def poll(n, marker, **bars):
        series = {f"2024-01-02 10:{m[1:]}:00": dict(zip(("1. open", "2. high", "3. low", "4. close", "5. volume"), v))
                  for m, v in bars.items()}
        return (n, "IBM", D + dt.timedelta(minutes=n), json.dumps(
            {"Meta Data": {"3. Last Refreshed": marker}, "Time Series (5min)": series}))

    polls = [poll(1, "a", m05=("2", "9", "1", "3", "10"), m00=("1", "2", "1", "2", "10")),
             poll(2, "a", m00=("7", "7", "7", "7", "7")),
             # The revision lowers the high of 10:05 and has no close.
             poll(3, "b", m05=("2", "4", "1.5", "n/a", "20")), (4, "IBM", D, "<html>")]
    write_daily_candles(spark.createDataFrame(polls, "poll_id long, symbol string, polled_at timestamp, body string"),
                        f"{scratch}/candles", f"{scratch}/rejected")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/candles").collect()] == [
        ("IBM", D.date(), 1.0, 4.0, 1.0, None, 30, 2)]
    assert {r.poll_id: r.reason for r in spark.read.parquet(f"{scratch}/rejected").collect()} == {
        2: "unchanged", 4: "not_json"}
