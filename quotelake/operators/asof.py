"""As-of lookups: the latest fact known at each moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(moments: DataFrame, facts: DataFrame, key: str, time: str, fact: str) -> DataFrame:
    """``moments`` with ``fact``: that of the latest row of ``facts`` at or before each moment.

    Both have ``key`` and ``time``, and ``facts`` has a non-NULL ``fact``
    besides; moments without an earlier fact get NULL.  Work is split by key
    and day, and only each day's last fact is carried over to later days, so a
    key that holds most rows is not gathered in one task.
    """
    day = F.to_date(time).alias("_day")
    rows = (facts.select(key, time, day, fact, F.lit(True).alias("_is_fact"))
            .unionByName(moments.select(key, time, day, F.lit(False).alias("_is_fact")), allowMissingColumns=True))
    # Facts of the same time come first: a moment knows them.
    upto = Window.partitionBy(key, "_day").orderBy(F.col(time), F.desc("_is_fact"))
    seen = rows.withColumn("_today", F.last(fact, ignorenulls=True).over(upto)).where(~F.col("_is_fact"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last_of_day = rows.groupBy(key, "_day").agg(
        F.max_by(fact, F.when(F.col("_is_fact"), F.col(time))).alias("_last"))
    carried = last_of_day.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    return seen.join(carried, [key, "_day"], "left").select(
        key, time, F.coalesce("_today", "_before").alias(fact))
