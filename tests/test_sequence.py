"""The skew-safe keyed helpers agree with plain per-key windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators.sequence import previous_value, running_total


def _rows(spark, n=400, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, rnd.choice(["hot"] * 6 + ["a", "b", "c"]),
             t0 + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400)),
             rnd.choice(["A", "B", "C", None]), rnd.randrange(0, 5)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, key string, ts timestamp, v string, w int")


def test_previous_value_matches_lag(spark):
    df = _rows(spark)
    w = Window.partitionBy("key").orderBy("ts", "id")
    expected = {r.id: r.p for r in df.select("id", F.coalesce(
        F.lag(F.struct("v")).over(w).getField("v"),
        F.when(F.lag("id").over(w).isNull(), F.lit("-"))).alias("p")).collect()}
    for bucket in (60, 3600, 10 ** 9):
        got = {r.id: r.p for r in previous_value(df, ["key"], ["ts", "id"], "v", "p",
                                                 default=F.lit("-"), bucket_seconds=bucket)
               .collect()}
        assert got == expected


def test_running_total_matches_cumulative_sum(spark):
    df = _rows(spark)
    w = (Window.partitionBy("key").orderBy("ts", "id")
         .rowsBetween(Window.unboundedPreceding, -1))
    expected = {r.id: r.s for r in df.select("id", F.coalesce(F.sum("w").over(w), F.lit(0))
                                             .alias("s")).collect()}
    for bucket in (60, 3600):
        got = {r.id: r.s for r in running_total(df, ["key"], ["ts", "id"], "w", "s",
                                                bucket_seconds=bucket).collect()}
        assert got == expected
