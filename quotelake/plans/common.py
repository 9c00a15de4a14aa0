"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.operators.decode import decode_fx_messages, decode_stock_messages
from quotelake.session import use_utc
from quotelake.sources.tables import read_table, table_path
from quotelake.sources.topics import feed_registry, select_topics

STOCK_FEED = "stock"
FX_FEED = "fx"


class FeedTables:
    """The feed's tables below one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def registry(self) -> DataFrame:
        return read_table(self.spark, self.root, "feed_topics", schemas.TOPIC_REGISTRY)

    def log(self) -> DataFrame:
        return read_table(self.spark, self.root, "feed_messages", schemas.TOPIC_LOG)

    def topics(self, *feeds: str) -> DataFrame:
        """Registered topics of the feeds named, of all where none is."""
        return feed_registry(self.registry(), *feeds)

    def feed_log(self, feed: str) -> DataFrame:
        """Records of the feed's registered topics, landing copies included."""
        return select_topics(self.log(), self.topics(feed))

    def subscribed_log(self) -> DataFrame:
        """Records of all registered topics with their ``feed``, landing copies included."""
        return self.log().join(self.registry().select("topic", "feed").distinct(), "topic")

    def stock_bars(self) -> DataFrame:
        return decode_stock_messages(self.feed_log(STOCK_FEED))

    def fx_quotes(self) -> DataFrame:
        return decode_fx_messages(self.feed_log(FX_FEED))

    def intraday_polls(self) -> DataFrame:
        return read_table(self.spark, self.root, "intraday_polls", schemas.INTRADAY_POLLS)

    def fx_polls(self) -> DataFrame:
        return read_table(self.spark, self.root, "fx_polls", schemas.FX_POLLS)

    def stored_bars(self) -> DataFrame:
        return read_table(self.spark, self.root, "stored_bars", schemas.STOCKS)

    def stored_rates(self) -> DataFrame:
        return read_table(self.spark, self.root, "stored_rates", schemas.CURRENCIES)

    def bar_archive(self) -> DataFrame:
        return read_table(self.spark, self.root, "bar_archive", schemas.ARCHIVE)
