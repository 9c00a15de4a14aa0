"""Reports on the merged stocks table: traded volume, largest movers, trends, stocks that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.averages import exponential_averages
from quotelake.plans.studies import BAR_SECONDS
from quotelake.plans.tables import stock_upsert_merge
from quotelake.session import checkpointed

TOP_MOVERS = 10
# Bars that the trend averages span.
TREND_SPANS = {"fast": 12, "slow": 26}


def volume_report(bars: DataFrame) -> DataFrame:
    """Bars, volume and turnover by symbol, day and hour, with subtotals up to the whole market.

    Subtotals add up the hourly rows, not the bars.  A column that a level does
    not use is NULL; so are sums without a value.
    """
    hourly = bars.groupBy("symbol", F.to_date("time").alias("day"), F.hour("time").alias("hour")).agg(
        F.count("*").alias("bars"), F.sum(F.col("volume").cast("long")).alias("volume"),
        F.sum(F.col("value").cast("double") * F.col("volume")).alias("turnover"))
    levels = [["symbol", "day", "hour"], ["symbol", "day"], ["symbol"], ["day", "hour"], ["day"], []]
    return hourly.groupingSets([[F.col(c) for c in level] for level in levels], "symbol", "day", "hour").agg(
        *[F.sum(c).alias(c) for c in ("bars", "volume", "turnover")])


def stock_volume_report(spark: SparkSession, tables: str) -> DataFrame:
    """Traded volume and turnover of the merged stocks table at six levels."""
    return volume_report(stock_upsert_merge(spark, tables))


def day_movers(bars: DataFrame, top: int = TOP_MOVERS) -> DataFrame:
    """The ``top`` gainers and losers of each UTC day, by the change from its first to its last bar.

    Stocks without a finite change are not ranked; ties go by symbol.  Each
    task passes on no more than ``top`` rows per day and direction.
    """
    daily = bars.groupBy("symbol", F.to_date("time").alias("day")).agg(
        F.min_by("value", "time").alias("opening"), F.max_by("value", "time").alias("closing"))
    change = F.try_divide(F.col("closing").cast("double"), F.col("opening").cast("double")) - 1
    moved = daily.withColumn("change", change).where((F.abs("change") < float("inf")) & (F.col("change") != 0))
    directed = moved.withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    strongest = Window.partitionBy("day", "direction").orderBy(F.desc(F.abs("change")), "symbol")
    return directed.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top).select(
        "day", "direction", "rank", "symbol", "opening", "closing", "change")


def stock_day_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's ten strongest gainers and losers in the merged stocks table."""
    return day_movers(stock_upsert_merge(spark, tables))


def stock_trend_averages(spark: SparkSession, tables: str) -> DataFrame:
    """A fast and a slow moving average beside every close of the merged stocks table."""
    # Numbering and carrying read the bars several times; the log is decoded once.
    bars = checkpointed(stock_upsert_merge(spark, tables).select("symbol", "time", "value"))
    return exponential_averages(bars, "symbol", "time", "value", TREND_SPANS)


def bar_returns(bars: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """The relative change of each bar from the one exactly ``bar_seconds`` before; none across gaps."""
    usable = bars.where((F.col("value") > 0) & (F.col("value") < float("inf"))).select(
        "symbol", "time", F.col("value").cast("double").alias("value"))
    before = usable.select("symbol", (F.col("time") + F.make_dt_interval(secs=F.lit(bar_seconds))).alias("time"),
                           F.col("value").alias("earlier"))
    return usable.join(before, ["symbol", "time"]).select(
        "symbol", "time", (F.col("value") / F.col("earlier") - 1).alias("change"))


def correlations(returns: DataFrame) -> DataFrame:
    """The correlation of every pair of symbols with two or more ``time``s in common, over those times.

    It is NULL where either symbol's returns are all equal.  Each time meets
    every two symbols once, as the result does; tasks add up their pairs
    before anything is shuffled by pair.
    """
    one = returns.select("time", F.col("symbol").alias("symbol_a"), F.col("change").alias("a"))
    other = returns.select("time", F.col("symbol").alias("symbol_b"), F.col("change").alias("b"))
    # F.corr fails where nothing varies.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = one.join(other, "time").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("shared"), correlation.alias("correlation"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("both_vary"))
    return pairs.where("shared >= 2").select(
        "symbol_a", "symbol_b", "shared", F.when(F.col("both_vary"), F.col("correlation")).alias("correlation"))


def stock_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Which stocks of the merged table move together, by their 5-minute returns."""
    bars = checkpointed(stock_upsert_merge(spark, tables).select("symbol", "time", "value"))
    return correlations(checkpointed(bar_returns(bars)))
