"""Raw responses of the quote service, one row per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import FX_POLLS, INTRADAY_POLLS


def read_intraday_polls(spark: SparkSession, path: str, stream: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """``poll_id, symbol, polled_at, body`` of intraday (stock bar) polls."""
    return _read(spark, path, INTRADAY_POLLS, stream, max_files_per_trigger)


def read_fx_polls(spark: SparkSession, path: str, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """``poll_id, from_currency, to_currency, polled_at, body`` of FX polls."""
    return _read(spark, path, FX_POLLS, stream, max_files_per_trigger)


def _read(spark, path, schema, stream, max_files_per_trigger):
    if not stream:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    from quotelake.sources.topics import stream_path

    return reader.parquet(stream_path(spark, path))
