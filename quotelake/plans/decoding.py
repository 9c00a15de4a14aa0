"""Decoding the topic log, and reporting what does not decode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import decode
from quotelake.operators.decode import split_unkeyed, unkeyed_report
from quotelake.plans.common import FX_FEED, STOCK_FEED, FeedTables
from quotelake.schemas import FX_KEY, STOCK_KEY

# Order in which a quarantine reports the first NULL key column.
STOCK_KEY_CHECK = ["time"]
FX_KEY_CHECK = ["time", "from_currency", "to_currency"]


def stock_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Typed bars of the registered stock topics, landing copies included."""
    return FeedTables(spark, tables).stock_bars()


def fx_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Typed quotes of the registered FX topics, landing copies included."""
    return FeedTables(spark, tables).fx_quotes()


def decode_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Records of either feed whose decoding leaves a payload field NULL; one log scan."""
    return decode.decode_failures(FeedTables(spark, tables).subscribed_log())


def unkeyed_stock(bars: DataFrame) -> DataFrame:
    _, unkeyed = split_unkeyed(bars, STOCK_KEY)
    return unkeyed_report(unkeyed, STOCK_FEED, STOCK_KEY_CHECK, topic_column="symbol")


def unkeyed_fx(quotes: DataFrame) -> DataFrame:
    _, unkeyed = split_unkeyed(quotes, FX_KEY)
    return unkeyed_report(unkeyed, FX_FEED, FX_KEY_CHECK)


def unkeyed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine: decoded records whose table key has a NULL, with the reason."""
    return decode.unkeyed_records(FeedTables(spark, tables).subscribed_log())
