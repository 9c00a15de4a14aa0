"""Reports on the FX quotes: a day's statistics every quarter hour, quoting sessions, quantiles, cross rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.windows import WINDOW_MINUTES, duration, relative_change, window_aggregates
from quotelake.plans.stats import fx_window_open_close, keyed_quotes
from quotelake.session import checkpointed, new_run_dir
from quotelake.streaming.jobs import WATERMARK_MINUTES

PAIR = ["from_currency", "to_currency"]
QUOTE_ORDER = ["time", "timestamp", "partition", "offset"]
DAY_PANES = 24 * 60 // WINDOW_MINUTES


def sliding_stats(quotes: DataFrame, panes: int = DAY_PANES, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per pair, the rates of every window of ``panes`` panes; one starts with each pane.

    Quotes are aggregated once per pane of ``minutes``, and windows combine
    panes, so neither shuffled rows nor the largest task grow with the overlap.
    Windows without a quote are left out.
    """
    seconds = minutes * 60
    pane = window_aggregates(quotes, PAIR, "time", "exchange_rate", QUOTE_ORDER, minutes).select(
        *PAIR, F.expr(f"unix_seconds(window.start) DIV {seconds}").alias("pane"), "max_value", "min_value",
        # As structs, NULL rates can open and close a window.
        F.struct("opening").alias("first"), F.struct("closing").alias("last"), "n_rows")
    previous = F.lag("pane").over(Window.partitionBy(*PAIR).orderBy("pane"))
    # Each start belongs to the first pane at or after it.
    reach = F.sequence(F.greatest(previous + 1, F.col("pane") - (panes - 1)), F.col("pane"))
    starts = pane.withColumn("reach", reach).withColumn("start", F.explode("reach"))
    ahead = Window.partitionBy(*PAIR).orderBy("start").rangeBetween(0, panes - 1)

    def own(name: str):
        return F.when(F.col("start") == F.col("pane"), F.col(name))

    whole = starts.select(
        *PAIR, "start", F.max(own("max_value")).over(ahead).alias("highest"),
        F.min(own("min_value")).over(ahead).alias("lowest"),
        F.first(own("first"), ignorenulls=True).over(ahead).alias("first"),
        F.last(own("last"), ignorenulls=True).over(ahead).alias("last"),
        F.sum(own("n_rows")).over(ahead).alias("quotes"))
    return whole.select(
        F.timestamp_seconds(F.col("start") * seconds).alias("start_time"),
        F.timestamp_seconds((F.col("start") + panes) * seconds).alias("end_time"), *PAIR,
        F.col("highest").alias("max_exchange_rate"), F.col("lowest").alias("min_exchange_rate"),
        relative_change(F.col("first.opening"), F.col("last.closing")).alias("change"), "quotes")


def fx_day_stats_sliding(spark: SparkSession, tables: str) -> DataFrame:
    """Every 15 minutes, each pair's rates over the 24 hours that follow."""
    return sliding_stats(keyed_quotes(spark, tables))


def quote_sessions(quotes: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Spans in which a pair was quoted without a pause of more than ``minutes``.

    Quotes of one pane of that length always belong together, so they are
    merged first; only panes are put in order, however busy a pair is.
    """
    panes = quotes.groupBy(*PAIR, F.window("time", duration(minutes))).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("quotes"))
    in_order = Window.partitionBy(*PAIR).orderBy("start_time")
    pause = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(in_order))
    begins = (F.coalesce(pause, F.lit(0)) > minutes * 60_000_000).cast("int")
    numbered = panes.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy(*PAIR, "session").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("quotes").alias("quotes")).drop("session")


def quote_sessions_stream(quotes: DataFrame, minutes: int = WINDOW_MINUTES,
                          delay_minutes: int = WATERMARK_MINUTES) -> DataFrame:
    """The sessions of a quote stream, each given out once the watermark has closed it.

    A late quote that reaches the stream before that joins the sessions on
    both sides of its place.
    """
    # A session window ends before its bound, and a pause of exactly ``minutes`` does not end a session.
    gap = F.session_window("time", f"{duration(minutes)} 1 microsecond")
    return quotes.withWatermark("time", duration(delay_minutes)).groupBy(*PAIR, gap).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count("*").alias("quotes")).drop("session_window")


def fx_quote_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """When each pair was quoted without a break, so that outages of the feed stand out."""
    return quote_sessions(keyed_quotes(spark, tables))


# Size of the quantile sketches: ranks are off by about 0.25 %.
SKETCH_SIZE = 2000


def write_rate_summaries(quotes: DataFrame, path: str) -> None:
    """One mergeable summary of the rates per pair and UTC day: a quantile sketch and the count."""
    rated = quotes.where(F.col("exchange_rate").isNotNull())
    rated.groupBy(*PAIR, F.to_date("time").alias("day")).agg(
        F.kll_sketch_agg_float("exchange_rate", F.lit(SKETCH_SIZE)).alias("sketch"),
        F.count("*").alias("quotes")).write.parquet(path)


def rate_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of each day and, by merging its days' sketches, of each week from Monday on."""
    weeks = summaries.groupBy(*PAIR, F.trunc("day", "week").alias("start_day")).agg(
        F.kll_merge_agg_float("sketch", F.lit(SKETCH_SIZE)).alias("sketch"), F.sum("quotes").alias("quotes"))
    days = summaries.withColumnRenamed("day", "start_day")
    both = days.withColumn("period", F.lit("day")).unionByName(weeks.withColumn("period", F.lit("week")))
    return both.select(*PAIR, "period", "start_day", "quotes", *[
        F.kll_sketch_get_quantile_float("sketch", F.lit(q)).alias(name)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))])


def fx_rate_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """How each pair's rates spread per day and week, from daily summaries."""
    path = new_run_dir(spark, "fx_rate_quantiles") + "/summaries"
    write_rate_summaries(keyed_quotes(spark, tables), path)
    return rate_quantiles(spark.read.parquet(path))


def cross_rates(rates: DataFrame) -> DataFrame:
    """Every way through a third currency beside the direct rate of the same window.

    ``rates`` has ``start_time``, the pair and ``rate``.  Joins are on the
    window and a currency, so work is split by both.
    """
    def leg(start: str, end: str, name: str) -> DataFrame:
        return rates.select("start_time", F.col("from_currency").alias(start), F.col("to_currency").alias(end),
                            F.col("rate").alias(name)).where(F.col(start) != F.col(end))

    through = leg("from_currency", "via_currency", "there").join(
        leg("via_currency", "to_currency", "onward"), ["start_time", "via_currency"])
    both = through.join(leg("from_currency", "to_currency", "direct_rate"), ["start_time", *PAIR])
    crossed = F.col("there").cast("double") * F.col("onward").cast("double")
    return both.select("start_time", "from_currency", "via_currency", "to_currency", "direct_rate",
                       crossed.alias("cross_rate"), (crossed > F.col("direct_rate").cast("double")).alias("better"))


def fx_cross_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Where changing money through a third currency beats the direct rate."""
    closing = fx_window_open_close(spark, tables).where("closing_rate > 0")
    return cross_rates(checkpointed(closing.select("start_time", *PAIR, F.col("closing_rate").alias("rate"))))
