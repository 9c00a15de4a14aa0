"""Price alerts: when a price first leaves the band that a holder set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpointed

# Tasks among which the alerts of one symbol are dealt.
SHARES = 16


def _outside(lowest: Column, highest: Column) -> Column:
    return (lowest <= F.col("lower")) | (highest >= F.col("upper"))


def _first_exit() -> Column:
    """The first bar of the day's ``path`` after the alert was set that lies outside its band."""
    return F.get(F.filter("path", lambda bar: (bar.time > F.col("set_at")) & _outside(bar.value, bar.value)), 0)


def first_exits(alerts: DataFrame, prices: DataFrame) -> DataFrame:
    """The alerts that fire, with the earliest later price at or beyond a limit.

    ``alerts`` has ``symbol``, ``set_at``, ``lower`` and ``upper``, and
    ``prices`` has ``symbol``, ``time`` and a ``value`` that is never NULL.
    Adds ``fired_at``, ``fired_value`` and ``side`` (``low`` or ``high``).

    An alert looks through the bars of its own day.  If none fires it, the lowest
    and highest price of each later day tell the one day to look through, so
    alerts are never paired with all later prices.
    """
    days = checkpointed(prices.groupBy("symbol", F.to_date("time").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("time", "value"))).alias("path"),
        F.min("value").alias("lowest"), F.max("value").alias("highest")))
    paths = days.select("symbol", "day", "path")
    today = checkpointed(alerts.withColumn("day", F.to_date("set_at")).join(paths, ["symbol", "day"], "left")
                         .withColumn("exit", _first_exit()).drop("path"))

    histories = days.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("day", "lowest", "highest"))).alias("history")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    exit_day = F.get(F.filter("history", lambda d: (d.day > F.col("day")) & _outside(d.lowest, d.highest)), 0).day
    waiting = today.where("exit IS NULL").withColumn("share", F.pmod(F.hash("set_at"), F.lit(SHARES)))
    later = (waiting.join(histories, ["symbol", "share"]).withColumn("day", exit_day).where("day IS NOT NULL")
             .drop("share", "history", "exit").join(paths, ["symbol", "day"]).withColumn("exit", _first_exit()))
    fired = today.where("exit IS NOT NULL").unionByName(later.drop("path"))
    return fired.select(
        *alerts.columns, F.col("exit.time").alias("fired_at"), F.col("exit.value").alias("fired_value"),
        F.when(F.col("exit.value") <= F.col("lower"), "low").otherwise("high").alias("side"))
