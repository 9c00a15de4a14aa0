"""Studies and checks of the keyed tables: values in other currencies, holes, differences from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.asof import latest_known
from quotelake.plans.common import FeedTables
from quotelake.plans.tables import fx_upsert_merge, stock_table_rebuild, stock_upsert_merge

BAR_SECONDS = 300
HOME_CURRENCY = "USD"
FOLLOWED_CURRENCIES = ("EUR", "RUB")


def value_in_currencies(bars: DataFrame, rates: DataFrame, home: str = HOME_CURRENCY,
                        currencies: tuple[str, ...] = FOLLOWED_CURRENCIES) -> DataFrame:
    """Each bar once per currency, valued at the latest usable rate known at its time.

    Usable rates are finite and above 0.  Rates are looked up for the distinct
    bar times, which are few beside the bars.
    """
    usable = rates.where((F.col("from_currency") == home) & F.col("to_currency").isin(*currencies)
                         & (F.col("exchange_rate") > 0) & (F.col("exchange_rate") < float("inf")))
    facts = usable.select("to_currency", "time", F.struct(
        "exchange_rate", F.col("time").alias("rate_time")).alias("rate"))
    each = F.explode(F.array(*map(F.lit, currencies))).alias("to_currency")
    known = latest_known(bars.select("time").distinct().select("time", each), facts, "to_currency", "time", "rate")
    return bars.select("symbol", "time", "value", each).join(known, ["to_currency", "time"], "left").select(
        "symbol", "time", "to_currency", "value", "rate.exchange_rate", "rate.rate_time",
        (F.col("value").cast("double") * F.col("rate.exchange_rate").cast("double")).alias("converted"))


def stock_value_in_currencies(spark: SparkSession, tables: str) -> DataFrame:
    """Every bar of the merged stocks table in the followed currencies."""
    return value_in_currencies(stock_upsert_merge(spark, tables), fx_upsert_merge(spark, tables))


def bar_gaps(bars: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Holes between successive bars of a symbol on one UTC day, with the number of bars missing."""
    by_day = Window.partitionBy("symbol", F.to_date("time")).orderBy("time")
    length = bar_seconds * 1_000_000
    apart = F.unix_micros("after_time") - F.unix_micros("before_time")
    return (bars.select("symbol", F.col("time").alias("before_time"), F.lead("time").over(by_day).alias("after_time"))
            .where(apart > length)
            .withColumn("missing_bars", F.expr(
                f"(unix_micros(after_time) - unix_micros(before_time) - 1) DIV {length}")))


def stock_bar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Holes in the merged stocks table, to be polled again."""
    return bar_gaps(stock_upsert_merge(spark, tables))


def audit_bars(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys on which a stored stocks table and one rebuilt from the log disagree, and how."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("symbol", "time", F.struct("value", "volume").alias(name))

    joined = side(stored, "stored").join(side(rebuilt, "log"), ["symbol", "time"], "full")
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("log").isNull(), "unlogged")
              .when(~F.col("stored").eqNullSafe(F.col("log")), "stale"))
    return joined.withColumn("status", status).where("status IS NOT NULL").select(
        "symbol", "time", "status", F.col("stored.value").alias("stored_value"),
        F.col("stored.volume").alias("stored_volume"), F.col("log.value").alias("log_value"),
        F.col("log.volume").alias("log_volume"))


def stock_table_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Bars of the stored stocks table that differ from the table rebuilt from the log."""
    return audit_bars(FeedTables(spark, tables).stored_bars(), stock_table_rebuild(spark, tables))
