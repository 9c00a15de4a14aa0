"""Ordered operations per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends all of a key's rows to one task; a
symbol holding a third of all polls would make that one task the whole job.
Here each key's rows are also split by a time bucket of the leading order
column: the per-row work runs per ``(key, bucket)``, and only a tiny summary
per ``(key, bucket)`` is carried across bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket: an hour of polls per symbol is a small task even
# for a symbol polled many times a second.
DEFAULT_BUCKET_SECONDS = 3600
_BUCKET = "_seq_bucket"


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def previous_value(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                   default: Column | None = None,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``.

    The first row of a key gets ``default``.  ``order[0]`` must be a
    timestamp; rows with equal order values are taken in any order.  The
    bucket summaries are read off the per-bucket window's own output, so the
    input is shuffled (and computed) once.
    """
    b = df.withColumn(_BUCKET, _bucket(order[0], bucket_seconds))
    local = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    b = (b.withColumn("_seq_prev", F.lag(F.struct(F.col(value).alias("v"))).over(local))
         .withColumn("_seq_next", F.lead(F.lit(1)).over(local)))
    last = (b.where(F.col("_seq_next").isNull())
            .select(*key, _BUCKET, F.struct(F.col(value).alias("v")).alias("_seq_last")))
    carry = (last.withColumn("_seq_carry", F.lag("_seq_last")
                             .over(Window.partitionBy(*key).orderBy(_BUCKET)))
             .select(*key, _BUCKET, "_seq_carry"))
    fallback = default if default is not None else F.lit(None)
    joined = b.join(carry, [*key, _BUCKET], "left")
    prev = (F.when(F.col("_seq_prev").isNotNull(), F.col("_seq_prev.v"))
            .when(F.col("_seq_carry").isNotNull(), F.col("_seq_carry.v"))
            .otherwise(fallback))
    return joined.withColumn(out, prev).drop(_BUCKET, "_seq_prev", "_seq_next", "_seq_carry")


def running_total(df: DataFrame, key: list[str], order: list[str], weight: Column | str,
                  out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: sum of ``weight`` over the earlier rows of the same key.

    With a weight of 1 this is the 0-based rank in ``order``, which must be
    unique per key; ``order[0]`` must be a timestamp.  As in
    ``previous_value``, bucket totals come from the window's own output.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    b = (df.withColumn("_seq_w", w.cast("long"))
         .withColumn(_BUCKET, _bucket(order[0], bucket_seconds)))
    local = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    b = (b.withColumn("_seq_local", F.coalesce(F.sum("_seq_w").over(before), F.lit(0)))
         .withColumn("_seq_next", F.lead(F.lit(1)).over(local)))
    totals = (b.where(F.col("_seq_next").isNull())
              .select(*key, _BUCKET, (F.col("_seq_local") + F.col("_seq_w")).alias("_seq_total")))
    earlier = (Window.partitionBy(*key).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    base = (totals.withColumn("_seq_base", F.coalesce(F.sum("_seq_total").over(earlier), F.lit(0)))
            .select(*key, _BUCKET, "_seq_base"))
    return (b.join(base, [*key, _BUCKET], "left")
            .withColumn(out, (F.col("_seq_base") + F.col("_seq_local")).cast("long"))
            .drop(_BUCKET, "_seq_w", "_seq_local", "_seq_next", "_seq_base"))
