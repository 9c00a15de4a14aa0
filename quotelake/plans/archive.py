"""The batch layer's archive: write decoded bars as lines, read one symbol back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.latest import latest_per_key
from quotelake.plans.common import FeedTables
from quotelake.plans.tables import stock_table_rebuild
from quotelake.schemas import STOCK_KEY
from quotelake.session import new_run_dir
from quotelake.sinks.archive import write_archive
from quotelake.sources.archive import parse_archive_lines, read_archive, read_archive_lines


def busiest_symbol(df: DataFrame) -> str | None:
    """The symbol with the most rows (ties by name): the default one to read."""
    top = (df.groupBy("symbol").count()
           .orderBy(F.desc("count"), F.asc("symbol")).select("symbol").first())
    return top.symbol if top else None


def archive_symbol_read(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """One symbol's archived lines as typed bars; by default the busiest symbol.

    The symbol filter reaches the scan, so only that symbol's data is read.
    """
    lines = FeedTables(spark, tables).bar_archive()
    chosen = symbol if symbol is not None else busiest_symbol(lines)
    return parse_archive_lines(lines.where(F.col("symbol") == F.lit(chosen)))


def archive_roundtrip(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Decoded bars written to the line archive in one batch; one symbol read back.

    By default the symbol with the most bars, found from the log's topic
    column alone (a bar's symbol is its topic), without decoding anything.
    """
    t = FeedTables(spark, tables)
    root = new_run_dir(spark, "archive_roundtrip") + "/archive"
    write_archive(t.stock_bars(), root)
    if symbol is None:
        symbol = busiest_symbol(t.feed_log("stock").select(F.col("topic").alias("symbol")))
    return read_archive(spark, root, symbol)


def compact_archive(lines: DataFrame, root: str, rejects: str) -> None:
    """Write each distinct bar of ``symbol, line`` rows once below ``root``.

    Lines without a readable time go to ``rejects`` as they are, repeats kept.
    """
    parsed = parse_archive_lines(lines, keep=("line",))
    write_archive(parsed.where("time IS NOT NULL").select("symbol", "time", "value", "volume").distinct(), root)
    parsed.where("time IS NULL").select("symbol", "line").write.parquet(rejects)


def archive_compact(spark: SparkSession, tables: str) -> DataFrame:
    """The whole line archive rewritten without repeated or unreadable lines, read back."""
    run = new_run_dir(spark, "archive_compact")
    compact_archive(FeedTables(spark, tables).bar_archive(), f"{run}/archive", f"{run}/rejected")
    return parse_archive_lines(read_archive_lines(spark, f"{run}/archive"))


def archived_bars(lines: DataFrame) -> DataFrame:
    """The archive's bars, one per symbol and time.

    Lines carry no write order, but a bar's volume only grows while the bar
    forms: the line with the greatest volume counts, then the greatest value.
    """
    return latest_per_key(parse_archive_lines(lines).where("time IS NOT NULL"), STOCK_KEY,
                          ["volume", "value"], ["value", "volume"])


def served_bars(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """All bars of both views with the ``layer`` they come from; the speed view wins, NULLs included."""
    both = batch.withColumn("layer", F.lit("batch")).unionByName(speed.withColumn("layer", F.lit("speed")))
    return latest_per_key(both, STOCK_KEY, ["layer"], ["value", "volume", "layer"])


def stock_history_serve(spark: SparkSession, tables: str) -> DataFrame:
    """The complete bar history: the archive, overlaid with the bars of the topic log."""
    run = new_run_dir(spark, "stock_history_serve")
    archived_bars(FeedTables(spark, tables).bar_archive()).write.parquet(f"{run}/batch")
    served_bars(spark.read.parquet(f"{run}/batch"), stock_table_rebuild(spark, tables)).write.parquet(f"{run}/served")
    return spark.read.parquet(f"{run}/served")
