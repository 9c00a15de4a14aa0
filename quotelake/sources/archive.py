"""The batch layer's line archive: JSON text lines in one folder per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import json_field_map, read_fields

# Fields of one archive line, read by exact name as their declared types.
ARCHIVE_LINE = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("value", T.FloatType()),
    T.StructField("volume", T.IntegerType()),
])

# Text files below ``<root>/symbol=<S>/``; the symbol is read from the path.
ARCHIVE_FILES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("symbol", T.StringType()),
])


def read_archive_lines(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """``symbol, line`` rows of the archive; a symbol filter prunes to one folder."""
    lines = spark.read.schema(ARCHIVE_FILES).text(root)
    if symbol is not None:
        lines = lines.where(F.col("symbol") == F.lit(symbol))
    return lines.select("symbol", F.col("value").alias("line"))


def parse_archive_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bars from ``symbol, line`` rows.

    Each line is one JSON object with ``time``, ``value`` and ``volume``; an
    empty, truncated or non-object line gives a row whose three fields are NULL.
    ``keep`` names further columns to carry along.
    """
    staged = lines.select("symbol", *keep, json_field_map(F.col("line")).alias("_fields"))
    c = read_fields(F.col("_fields"), ARCHIVE_LINE)
    return staged.select("symbol", *keep, *[c[f.name].alias(f.name) for f in ARCHIVE_LINE.fields])


def read_archive(spark: SparkSession, root: str, symbol: str) -> DataFrame:
    """One symbol's archived bars, reading only that symbol's folder."""
    return parse_archive_lines(read_archive_lines(spark, root, symbol))
