"""Averages, correlations and price alerts against plain loops, on prices made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quotelake.operators.alerts import first_exits
from quotelake.operators.averages import BLOCK, exponential_averages
from quotelake.plans.stock_reports import bar_returns, correlations

D = dt.datetime(2024, 1, 2)
BARS = "symbol string, time timestamp, value float"


def _bars(symbol, values, minutes=5):
    return [(symbol, D + dt.timedelta(minutes=minutes * i), v) for i, v in enumerate(values)]


def test_averages_equal_a_loop_over_several_blocks(spark):
    rnd = random.Random(3)
    odd = [None, 0.0, -1.0, float("nan"), float("inf")]
    hot = [rnd.choice(odd) if rnd.random() < 0.1 else rnd.uniform(1, 100) for _ in range(3 * BLOCK)]
    # A price far above all others still counts for what the decay leaves of it.
    prices = {"hot": [None, *hot], "spike": [3e38] + [1e-30] * (2 * BLOCK), "none": odd, "one": [5.0]}
    rows = [r for symbol, values in prices.items() for r in _bars(symbol, values)]
    spans = {"fast": 12, "slow": 26, "short": 3}
    got = exponential_averages(spark.createDataFrame(rows, BARS), "symbol", "time", "value", spans).collect()
    assert len(got) == len(rows)
    found = {(r.symbol, r.time): r for r in got}
    for symbol, values in prices.items():
        series = spark.createDataFrame(_bars(symbol, values), BARS).collect()  # as 32-bit floats
        for name, span in spans.items():
            average, weight = None, 2 / (span + 1)
            for r in series:
                if r.value is not None and 0 < r.value < math.inf:
                    average = r.value if average is None else weight * r.value + (1 - weight) * average
                value = found[symbol, r.time][name]
                assert value is None if average is None else value == pytest.approx(average, rel=1e-9, abs=0)


def test_returns_span_no_gap_and_equal_returns_have_no_correlation(spark):
    rows = _bars("A", [1.0, 2.0, 3.0, 9.0]) + _bars("B", [2.0, 4.0, 6.0, 18.0]) + _bars("C", [1.0, 2.0, 4.0, 8.0])
    rows += _bars("gaps", [1.0, 2.0, 3.0], minutes=10) + _bars("zero", [1.0, 0.0, 1.0, 2.0])
    returns = bar_returns(spark.createDataFrame(rows, BARS))
    assert {r.symbol: r["count"] for r in returns.groupBy("symbol").count().collect()} == {
        "A": 3, "B": 3, "C": 3, "zero": 1}
    got = {(r.symbol_a, r.symbol_b): (r.shared, r.correlation) for r in correlations(returns).collect()}
    assert got == {("A", "B"): (3, pytest.approx(1.0)), ("A", "C"): (3, None), ("B", "C"): (3, None)}


def test_alerts_fire_at_the_first_later_price_outside_the_band(spark):
    rnd = random.Random(5)
    prices, alerts = [], []
    for symbol in ("A", "B"):
        price = 100.0
        for i in range(600):
            price *= 1 + rnd.uniform(-0.004, 0.004)
            prices.append((symbol, D + dt.timedelta(minutes=20 * i), price))
        alerts += [(symbol, D + dt.timedelta(minutes=rnd.randrange(13_000)), 100 - w, 100 + w, i)
                   for i in range(200) for w in [rnd.uniform(0, 12)]]
    # A price at the limit fires; one at the alert's own time does not; a symbol without prices stays silent.
    prices += [("C", D, 50.0), ("C", D + dt.timedelta(days=3), 90.0), ("C", D + dt.timedelta(days=4), 50.0)]
    alerts += [("C", D, 90.0, 110.0, 0), ("C", D, 90.0, 110.0, 0), ("C", D, 40.0, 95.0, 1), ("D", D, 1.0, 2.0, 0)]
    stored = spark.createDataFrame(prices, BARS)
    got = first_exits(spark.createDataFrame(
        alerts, "symbol string, set_at timestamp, lower double, upper double, value int"), stored).collect()
    series = stored.orderBy("time").collect()
    want = []
    for symbol, set_at, lower, upper, n in alerts:
        exits = [p for p in series if p.symbol == symbol and p.time > set_at and not lower < p.value < upper]
        if exits:
            side = "low" if exits[0].value <= lower else "high"
            want.append((symbol, set_at, lower, upper, n, exits[0].time, exits[0].value, side))
    assert sorted(map(tuple, got)) == sorted(want) and 200 < len(want) < len(alerts)
    assert first_exits(spark.createDataFrame(alerts, "symbol string, set_at timestamp, lower double, upper double, "
                                             "value int"), stored.where(F.lit(False))).count() == 0
