"""The two feeds joined while they arrive: each bar valued at the quotes of the minutes before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.asof import latest_known
from quotelake.operators.decode import decode_fx_messages, decode_stock_messages
from quotelake.plans.common import FX_FEED, STOCK_FEED, FeedTables
from quotelake.plans.streams import REPLAY_SLICES
from quotelake.plans.studies import FOLLOWED_CURRENCIES, HOME_CURRENCY
from quotelake.session import kept, new_run_dir
from quotelake.sources.replay import replay
from quotelake.sources.topics import TopicSource
from quotelake.streaming.jobs import StreamRun, read_batches, run_to_end, start_ingest, write_batch_output

# How old a quote may be when a bar is valued at it.
QUOTE_MINUTES = 15
RECORD = ["partition", "offset", "topic"]


def usable_quotes(records: DataFrame, home: str, currencies: tuple[str, ...],
                  earlier: DataFrame | None = None) -> DataFrame:
    """The quotes to each currency with a finite rate above 0: ``to_currency``, ``quoted_at`` and ``quote``.

    ``earlier`` ones, in the same shape, are added.
    """
    quotes = decode_fx_messages(records.where(F.col("feed") == FX_FEED))
    usable = quotes.where((F.col("from_currency") == home) & F.col("to_currency").isin(*currencies)
                          & (F.col("exchange_rate") > 0)).select(
        "to_currency", F.col("timestamp").alias("quoted_at"), F.struct(*RECORD, "exchange_rate").alias("quote"))
    return usable if earlier is None else usable.unionByName(earlier)


def last_of_each_moment(quotes: DataFrame) -> DataFrame:
    """Of the quotes to a currency that were appended at the same moment, the last one."""
    return quotes.groupBy("to_currency", "quoted_at").agg(F.max("quote").alias("quote"))


def value_as_published(records: DataFrame, quotes: DataFrame, currencies: tuple[str, ...],
                       minutes: int = QUOTE_MINUTES) -> DataFrame:
    """Each bar once per currency, at the last quote appended before it, by ``minutes`` at most.

    Bars without such a quote stay, without a value.  Quotes are looked up for
    the distinct moments at which stock records were appended, which are known
    without decoding them; each bar then meets its moment once per currency.
    """
    stock = records.where(F.col("feed") == STOCK_FEED)
    bars = decode_stock_messages(stock).where("time IS NOT NULL").withColumnRenamed("timestamp", "appended_at")
    moments = stock.select(F.col("timestamp").alias("published_at")).distinct().select(
        F.explode(F.array(*map(F.lit, currencies))).alias("to_currency"), "published_at")
    # A quote counts from the microsecond after it on: bars appended with it do not know it.
    facts = last_of_each_moment(quotes).select(
        "to_currency", (F.col("quoted_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("published_at"),
        F.struct("quoted_at", "quote.exchange_rate").alias("known"))
    recent = F.col("known.quoted_at") >= F.col("published_at") - F.expr(f"INTERVAL {minutes} MINUTES")
    known = latest_known(moments, facts, "to_currency", "published_at", "known").withColumn(
        "known", F.when(recent, F.col("known")))
    # The moments grow with the bars and the currencies: too many to broadcast.
    valued = bars.join(known.hint("merge"), F.col("appended_at").eqNullSafe(F.col("published_at")))
    return valued.select(
        "symbol", "time", "partition", "offset", "published_at", "to_currency", "value",
        "known.exchange_rate", "known.quoted_at",
        (F.col("value").cast("double") * F.col("known.exchange_rate").cast("double")).alias("converted"))


def start_valuation(records: DataFrame, path: str, run: StreamRun, home: str = HOME_CURRENCY,
                    currencies: tuple[str, ...] = FOLLOWED_CURRENCIES) -> StreamingQuery:
    """Value the bars of a stream of both feeds' records, which arrive in the order they were appended.

    From one micro-batch to the next it keeps two quotes a currency, all that
    later bars can use: the last one, and the one before for bars appended at
    the same moment as the last.
    """
    latest = Window.partitionBy("to_currency").orderBy(F.desc("quoted_at"))

    def value(batch: DataFrame, batch_id: int, earlier: DataFrame | None) -> DataFrame:
        with kept(usable_quotes(batch, home, currencies, earlier)) as quotes:
            last_two = (last_of_each_moment(quotes).withColumn("age", F.row_number().over(latest))
                        .where("age <= 2").drop("age"))
            # Fetching these few rows first fills what is kept, so that the valuation does not read the batch again.
            progress = batch.sparkSession.createDataFrame(last_two.toArrow(), last_two.schema)
            write_batch_output(value_as_published(batch, quotes, currencies), path, batch_id)
        return progress

    return start_ingest(records.select(*RECORD, "timestamp", "value", "feed"), value, run)


def stock_value_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Every published bar in the followed currencies, at the latest quote of the 15 minutes before.

    The log arrives in append order over several micro-batches, and the stream
    is stopped and started again between them.
    """
    t = FeedTables(spark, tables)
    run = new_run_dir(spark, "stock_value_stream")
    source = TopicSource(path=f"{run}/log")
    feeds = t.registry().select("topic", "feed").distinct()
    for _ in replay(t.subscribed_log().drop("feed"), "timestamp", source.path, REPLAY_SLICES):
        records = source.read_stream(spark, t.topics()).join(feeds, "topic")
        run_to_end(start_valuation(records, f"{run}/values", StreamRun(f"{run}/checkpoint")))
    return read_batches(spark, f"{run}/values")
