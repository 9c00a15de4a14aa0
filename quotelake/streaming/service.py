"""The feed service: raw stocks, raw FX and FX statistics as three streaming queries.

The three queries share one session and recover independently, each from its
own checkpoint.  The service fails as a whole: when any query stops with an
error, the others are stopped and the error is raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.decode import decode_fx_messages, decode_stock_messages, split_unkeyed
from quotelake.plans.common import FX_FEED, STOCK_FEED, FeedTables
from quotelake.plans.decoding import unkeyed_fx, unkeyed_stock
from quotelake.plans.tables import currencies_table, log_rows, stocks_table, stored_rows
from quotelake.schemas import FX_KEY
from quotelake.sources.topics import TopicSource
from quotelake.streaming.jobs import (
    StreamRun,
    fx_stats_stream,
    start_from,
    start_stats_upsert,
    start_upsert,
)


class FeedService:
    """Starts, watches and stops the three queries of the feed.

    ``topics`` names the topics to follow instead of the registry's, as
    ``(stock topics, FX topics)``.
    """

    def __init__(self, tables: FeedTables, root: str, source: TopicSource, trigger: dict | None = None,
                 topics: tuple[DataFrame | list[str], DataFrame | list[str]] | None = None):
        from quotelake.plans.streams import stats_table

        self.t = tables
        self.root = root
        self.source = source
        self.trigger = trigger or {"availableNow": True}
        self.topics = topics or (tables.topics(STOCK_FEED), tables.topics(FX_FEED))
        self.stocks = stocks_table(f"{root}/stocks")
        self.currencies = currencies_table(f"{root}/currencies")
        self.stats = stats_table(f"{root}/currencies_stats")
        self.queries: list[StreamingQuery] = []

    def _run(self, name: str, trigger: dict) -> StreamRun:
        return StreamRun(f"{self.root}/checkpoints/{name}", dict(trigger))

    def start(self) -> list[StreamingQuery]:
        spark = self.t.spark
        self.stocks.seed(stored_rows(self.t.stored_bars()))
        self.currencies.seed(stored_rows(self.t.stored_rates()))
        stock_topics, fx_topics = self.topics

        def stocks(log, trigger):
            return start_upsert(log_rows(decode_stock_messages(log)), self.stocks, unkeyed_stock,
                                f"{self.root}/quarantine/stocks", self._run("stocks", trigger))

        def currencies(log, trigger):
            return start_upsert(log_rows(decode_fx_messages(log)), self.currencies, unkeyed_fx,
                                f"{self.root}/quarantine/currencies", self._run("currencies", trigger))

        def stats(log, trigger):
            quotes = split_unkeyed(decode_fx_messages(log), FX_KEY)[0]
            return start_stats_upsert(fx_stats_stream(quotes), self.stats,
                                      self._run("currencies_stats", trigger))

        self.queries = [
            start_from(self.source, spark, topics, build,
                       self._run(name, self.trigger).checkpoint, dict(self.trigger))
            for name, topics, build in (("stocks", stock_topics, stocks),
                                        ("currencies", fx_topics, currencies),
                                        ("currencies_stats", fx_topics, stats))
        ]
        return self.queries

    def await_all(self, poll_seconds: int = 2) -> None:
        """Block until every query ends; on the first failure stop all and raise it.

        Only the service's own queries are watched, so a query that failed
        earlier elsewhere in the session does not end this service.
        """
        pending = list(self.queries)
        while pending:
            for q in list(pending):
                try:
                    finished = q.awaitTermination(poll_seconds)
                except Exception:
                    self.stop()
                    raise
                if finished or not q.isActive:
                    error = q.exception()
                    if error is not None:
                        self.stop()
                        raise error
                    pending.remove(q)

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()

    def table_counts(self) -> DataFrame:
        """Rows held by each of the service's tables."""
        named = (("stocks", self.stocks), ("currencies", self.currencies), ("currencies_stats", self.stats))
        return reduce(DataFrame.unionByName, [
            table.read(self.t.spark).agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
            for name, table in named])
