"""Last write wins per key: the semantics of an INSERT into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key with ``values`` taken together from its last write.

    The last write is the row with the greatest ``order``; NULL values win
    like any other.  Plans as a partial aggregation before the shuffle, so
    keys written many times shrink on the map side.
    """
    latest = F.max_by(F.struct(*[F.col(v) for v in values]),
                      F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(latest.alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]))
