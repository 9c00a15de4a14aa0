"""The line archive: one JSON object per line, in one text folder per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import format_event_time


def archive_line(time: Column, value: Column, volume: Column) -> Column:
    """``{"time": "yyyy-MM-dd HH:mm:ss.SSS", "value": ..., "volume": ...}``; NULLs left out."""
    return F.to_json(F.named_struct(F.lit("time"), format_event_time(time),
                                    F.lit("value"), value, F.lit("volume"), volume))


def archive_records(bars: DataFrame) -> DataFrame:
    """``symbol, value`` rows ready for the text sink (``value`` is the line)."""
    return bars.select("symbol", archive_line(F.col("time"), F.col("value"), F.col("volume"))
                       .alias("value"))


def write_archive(bars: DataFrame, root: str, mode: str = "append") -> None:
    """Batch write of bars to ``<root>/symbol=<S>/`` text files.

    Rows are gathered by symbol first, so files do not multiply with tasks;
    a symbol too large for one task gets several.
    """
    archive_records(bars).hint("rebalance", "symbol").write.mode(mode).partitionBy("symbol").text(root)
