"""FX window statistics over the decoded log, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.decode import split_unkeyed
from quotelake.operators.windows import assign_windows
from quotelake.operators.windows import fx_window_open_close as open_close_of
from quotelake.operators.windows import fx_window_stats as stats_of
from quotelake.plans.common import FeedTables
from quotelake.schemas import FX_KEY


def keyed_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded quotes with a full key; repeats and landing copies count."""
    keyed, _ = split_unkeyed(FeedTables(spark, tables).fx_quotes(), FX_KEY)
    return keyed


def fx_stats_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair and 15-minute window: lowest and highest rate and relative change."""
    return stats_of(keyed_quotes(spark, tables))


def fx_window_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Each keyed quote with the bounds of its 15-minute window."""
    return assign_windows(keyed_quotes(spark, tables)).select(
        "topic", "partition", "offset", "from_currency", "to_currency", "time",
        "exchange_rate", "start_time", "end_time")


def fx_window_open_close(spark: SparkSession, tables: str) -> DataFrame:
    """Opening and closing rate and quote count per pair and window."""
    return open_close_of(keyed_quotes(spark, tables))
