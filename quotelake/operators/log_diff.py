"""Comparing two copies of a topic log by digests of short ranges of offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpointed

# Offsets per range.
RANGE = 64
RECORD = ["topic", "partition", "offset"]
IN_RANGE = ["topic", "partition", "range"]


def _ranged(log: DataFrame, size: int) -> DataFrame:
    return log.select(*RECORD, "value", F.floor(F.col("offset") / size).alias("range"))


def range_digests(log: DataFrame, size: int = RANGE) -> DataFrame:
    """One 64-bit ``digest`` per topic, partition and range of ``size`` offsets.

    It covers offsets and values, tells a NULL value from an empty one, and
    does not depend on row order or on repeated records.  Records are hashed
    before they are grouped, so that grouping holds no values.
    """
    record = F.xxhash64("offset", F.col("value").isNull(), "value").alias("record")
    return _ranged(log, size).select(*IN_RANGE, record).groupBy(*IN_RANGE).agg(
        F.xxhash64(F.array_sort(F.collect_set("record"))).alias("digest"))


def differing_records(source: DataFrame, copy: DataFrame, size: int = RANGE) -> DataFrame:
    """Records on which two logs differ: ``missing`` from the copy, ``extra`` in it, or ``changed``.

    Only ranges whose digests differ are compared record by record, value
    against value; what else the logs hold is neither shuffled nor joined.
    """
    ours, theirs = range_digests(source, size), range_digests(copy, size).withColumnRenamed("digest", "copied")
    ranges = checkpointed(ours.join(theirs, IN_RANGE, "full")
                          .where(~F.col("digest").eqNullSafe(F.col("copied"))).select(*IN_RANGE))

    def records(log: DataFrame, name: str) -> DataFrame:
        return (_ranged(log, size).join(ranges, IN_RANGE, "left_semi").dropDuplicates(RECORD)
                .select(*RECORD, F.struct("value").alias(name)))

    status = (F.when(F.col("copied").isNull(), "missing").when(F.col("original").isNull(), "extra")
              .when(~F.col("original.value").eqNullSafe(F.col("copied.value")), "changed"))
    return (records(source, "original").join(records(copy, "copied"), RECORD, "full")
            .select(*RECORD, status.alias("status")).where("status IS NOT NULL"))
