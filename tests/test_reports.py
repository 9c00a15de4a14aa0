"""Reports on quotes and bars: edges of sessions, error of the quantiles, how plans grow."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotelake.plans import fx_reports, live_values, stock_reports
from quotelake.plans.stats import keyed_quotes
from quotelake.schemas import TOPIC_LOG
from quotelake.streaming.jobs import StreamRun, run_to_end, start_file_sink

D = dt.datetime(2024, 1, 2)
QUOTES = "from_currency string, to_currency string, time timestamp, exchange_rate float"


def _quotes(spark, minutes, to="EUR"):
    return spark.createDataFrame([("USD", to, D + dt.timedelta(minutes=m), 1.0) for m in minutes], QUOTES)


def _spans(rows):
    return sorted(((r.start_time - D) / dt.timedelta(minutes=1), (r.end_time - D) / dt.timedelta(minutes=1), r.quotes)
                  for r in rows)


def test_a_pause_of_exactly_the_limit_does_not_end_a_session(spark):
    # One microsecond more than 15 minutes lies before the last quote.
    times = [0, 15, 29.5, 44.5 + 1 / 60_000_000, 200, 200]
    got = _spans(fx_reports.quote_sessions(_quotes(spark, times)).collect())
    assert [(a, round(b, 3), n) for a, b, n in got] == [(0, 29.5, 3), (pytest.approx(44.5), 44.5, 1), (200, 200, 2)]
    assert fx_reports.quote_sessions(_quotes(spark, [])).count() == 0


def test_streamed_sessions_are_joined_by_late_quotes_and_equal_the_batch(spark, scratch):
    def deliver(minutes):
        _quotes(spark, minutes).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(QUOTES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/log")
        run_to_end(start_file_sink(fx_reports.quote_sessions_stream(stream, delay_minutes=60), f"{scratch}/out",
                                   StreamRun(f"{scratch}/ck")))

    # The quote at 42 comes last but one and lies between two sessions; a pause of 15 minutes follows.
    for minutes in ([0, 10, 30], [55, 70], [42, 20], [300], [500]):
        deliver(minutes)
    closed = _spans(spark.read.parquet(f"{scratch}/out").collect())
    batch = _spans(fx_reports.quote_sessions(_quotes(spark, [0, 10, 30, 55, 70, 42, 20, 300, 500])).collect())
    assert batch == [(0, 70, 7), (300, 300, 1), (500, 500, 1)]
    assert closed == batch[:-1]


def test_quantiles_of_days_and_weeks_stay_within_one_percent_of_the_ranks(spark, data_root):
    groups = defaultdict(list)
    for folder in ("odd", "sf0.01"):
        groups.clear()
        for r in keyed_quotes(spark, f"{data_root}/{folder}").where("exchange_rate IS NOT NULL").collect():
            day = r.time.date()
            for period, start in (("day", day), ("week", day - dt.timedelta(days=day.weekday()))):
                groups[r.from_currency, r.to_currency, period, start].append(r.exchange_rate)
        got = fx_reports.fx_rate_quantiles(spark, f"{data_root}/{folder}").collect()
        assert {tuple(r[:4]): r.quotes for r in got} == {k: len(v) for k, v in groups.items()}
        for r in got:
            rates = groups[tuple(r[:4])]
            for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
                assert sum(x < value for x in rates) / len(rates) <= q + 0.01
                assert sum(x <= value for x in rates) / len(rates) >= q - 0.01


def test_quantiles_of_many_quotes(spark, scratch):
    quotes = spark.range(400_000).select(
        F.lit("USD").alias("from_currency"), F.lit("EUR").alias("to_currency"),
        F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id") % 604_800).alias("time"),
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("float").alias("exchange_rate"))
    fx_reports.write_rate_summaries(quotes, f"{scratch}/summaries")
    got = fx_reports.rate_quantiles(spark.read.parquet(f"{scratch}/summaries")).collect()
    assert len(got) == 6 and {r.quotes for r in got if r.period == "week"} == {400_000}
    for r in got:
        assert abs(r.p05 - 50_000) < 10_000 and abs(r.p50 - 500_000) < 10_000 and abs(r.p95 - 950_000) < 10_000


def test_sliding_statistics_shuffle_quotes_once_per_pane(spark, data_root):
    plan = fx_reports.fx_day_stats_sliding(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    # The registered topics, the panes and the pairs; windows add none.
    assert plan.count("hashpartitioning") == 3


def test_cross_rates_of_made_up_rates(spark):
    # Rates made up for the test: one triangle, one open chain, one rate of a currency to itself.
    rows = [(1, "A", "B", 2.0), (1, "B", "C", 3.0), (1, "A", "C", 5.0), (1, "C", "D", 1.0), (1, "A", "A", 1.0),
            (2, "A", "B", 2.0), (2, "A", "C", 7.0)]
    rates = spark.createDataFrame(rows, "start_time int, from_currency string, to_currency string, rate float")
    assert [tuple(r) for r in fx_reports.cross_rates(rates).collect()] == [(1, "A", "B", "C", 5.0, 6.0, True)]


def test_movers_are_limited_before_the_shuffle(spark, data_root):
    plan = stock_reports.stock_day_movers(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_values_do_not_depend_on_where_micro_batches_end(spark, scratch):
    # Records made up for the test, appended at these seconds; two bars share a moment with quotes.
    def record(second, offset, topic, payload):
        at = D + dt.timedelta(seconds=second)
        return (topic, 0, offset, at, 0, None, json.dumps(payload).encode(), "fx" if "_and_" in topic else "stock")

    def quote(second, offset, rate):
        return record(second, offset, "USD_and_EUR", {
            "From Currency Code": "USD", "To Currency Code": "EUR", "Exchange Rate": rate, "Last Refreshed": "2024-01-02"})

    def bar(second, offset):
        return record(second, offset, "IBM", {"Timestamp": "2024-01-02", "Value": 2.0, "Volume": 1})

    rows = [bar(0, 0), quote(10, 0, 1.0), quote(20, 1, 3.0), bar(20, 1), quote(20, 2, 4.0), bar(21, 2),
            bar(920, 3), bar(921, 4)]
    schema = TOPIC_LOG.fields + [StructField("feed", StringType())]
    log = spark.createDataFrame(rows, StructType(schema))
    want = [(0, None), (1, 2.0), (2, 8.0), (3, 8.0), (4, None)]
    quotes = live_values.usable_quotes(log, "USD", ("EUR",))
    valued = live_values.value_as_published(log, quotes, ("EUR",)).collect()
    assert sorted((r.offset, r.converted) for r in valued) == want
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], log.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/log")
        run_to_end(live_values.start_valuation(stream, f"{scratch}/values", StreamRun(f"{scratch}/ck"),
                                               currencies=("EUR",)))
    assert sorted((r.offset, r.converted) for r in spark.read.parquet(f"{scratch}/values").collect()) == want


def test_valuation_decodes_stock_messages_once(spark):
    # Records made up for the test: a bar, one appended at an unknown time, and one that cannot be read.
    bar = json.dumps({"Timestamp": "2024-01-02", "Value": 2.0, "Volume": 1}).encode()
    rows = [("IBM", 0, 0, D, bar, "stock"), ("IBM", 0, 1, None, bar, "stock"), ("IBM", 0, 2, D, b"{", "stock")]
    log = spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, value binary, feed string")
    quotes = spark.createDataFrame(
        [("EUR", at, (0, 0, "USD_and_EUR", 1.5)) for at in (D - dt.timedelta(minutes=1), None)],
        "to_currency string, quoted_at timestamp,"
        " quote struct<partition: int, offset: long, topic: string, exchange_rate: float>")
    valued = live_values.value_as_published(log, quotes, ("EUR", "RUB"))
    assert sorted((r.offset, r.to_currency, r.converted) for r in valued.collect()) == [
        (0, "EUR", 3.0), (0, "RUB", None), (1, "EUR", None), (1, "RUB", None)]
    plan = valued._jdf.queryExecution().optimizedPlan().toString()
    assert sum("from_json" in line for line in plan.splitlines()) == 1
