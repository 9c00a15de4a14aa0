"""The keyed tables: stocks and currencies, merged from the log or rebuilt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.operators.decode import split_unkeyed
from quotelake.operators.latest import latest_per_key
from quotelake.operators.windows import stock_window_stats as window_stats_of_bars
from quotelake.plans.common import FeedTables
from quotelake.schemas import CURRENCIES, FX_KEY, STOCK_KEY, STOCKS
from quotelake.sinks.tables import KeyedTable

# Write order of a stored row or log record: stored rows first, then the log
# by append time, partition and offset.
WRITE_ORDER = ("write_rank", "timestamp", "partition", "offset")
WRITE_COLUMNS = (StructType().add("write_rank", "integer").add("timestamp", "timestamp")
                 .add("partition", "integer").add("offset", "long"))
# Write rank of rows of a stored table, which lose to every log write.
STORED_RANK = 0
LOG_RANK = 1


def stocks_table(path: str) -> KeyedTable:
    """The stocks table: close and volume per ``(symbol, time)``."""
    return KeyedTable(path, StructType(STOCKS.fields + WRITE_COLUMNS.fields), STOCK_KEY, WRITE_ORDER)


def currencies_table(path: str) -> KeyedTable:
    """The currencies table: rate per ``(from_currency, to_currency, time)``."""
    return KeyedTable(path, StructType(CURRENCIES.fields + WRITE_COLUMNS.fields), FX_KEY, WRITE_ORDER)


def stored_rows(stored: DataFrame) -> DataFrame:
    """Rows of a stored table with the write order of rows older than any log record."""
    return stored.select("*", F.lit(STORED_RANK).alias("write_rank"),
                         F.lit(None).cast("timestamp").alias("timestamp"),
                         F.lit(None).cast("int").alias("partition"),
                         F.lit(None).cast("long").alias("offset"))


def log_rows(decoded: DataFrame) -> DataFrame:
    """Decoded log rows with their write order."""
    return decoded.withColumn("write_rank", F.lit(LOG_RANK))


def merged(key: tuple[str, ...], values: tuple[str, ...], decoded: DataFrame,
           stored: DataFrame | None = None) -> DataFrame:
    """The last write per key over decoded log rows and, where given, a stored table.

    Rows whose key has a NULL are left out.  One aggregation, which keeps one
    row per key of each task before the shuffle.
    """
    rows = log_rows(decoded).select(*key, *values, *WRITE_ORDER)
    if stored is not None:
        rows = rows.unionByName(stored_rows(stored))
    keyed, _ = split_unkeyed(rows, key)
    return latest_per_key(keyed, key, list(WRITE_ORDER), list(values))


def stock_upsert_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The stored stocks table with the whole decoded log merged in as one batch."""
    t = FeedTables(spark, tables)
    return merged(STOCK_KEY, ("value", "volume"), t.stock_bars(), t.stored_bars())


def fx_upsert_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The stored currencies table with the whole decoded log merged in as one batch."""
    t = FeedTables(spark, tables)
    return merged(FX_KEY, ("exchange_rate",), t.fx_quotes(), t.stored_rates())


def stock_table_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Batch layer: the stocks table rebuilt from the whole log, no stored table."""
    return merged(STOCK_KEY, ("value", "volume"), FeedTables(spark, tables).stock_bars())


def fx_table_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Batch layer: the currencies table rebuilt from the whole log, no stored table."""
    return merged(FX_KEY, ("exchange_rate",), FeedTables(spark, tables).fx_quotes())


def stock_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol and 15-minute window of the merged stocks table: high, low, change."""
    return window_stats_of_bars(stock_upsert_merge(spark, tables))
