"""Line dedup: remove lines that many sites share.

Each line gets a HyperLogLog sketch of the sites it stands on.  Sketches merge
as rows are aggregated, so a line on every page costs no more than a rare one.
Where the estimate is too near the threshold to tell, sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import row_key, whole
from quotelake.session import checkpointed

MIN_SITES = 10
# 2**11 registers: a standard error of 2.3 %.
SKETCH_BITS = 11
STANDARD_ERRORS = 4


def lines_of(text: str) -> Column:
    """The lines of a text column; a null text has one empty line."""
    return F.split(whole(text), "\n")


def _line_hash(line: str) -> Column:
    """Lines are the same when equal without outer white space."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"\s+$", "")))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` hashes that stand on at least ``min_sites`` different sites.

    ``lines`` has ``line`` and ``site``; a null site counts as none.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    error = STANDARD_ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2)
    spread = checkpointed(spread.where(F.col("sites") >= min_sites * (1 - error) - 1))
    sure = F.col("sites") > min_sites * (1 + error) + 1
    near = lines.join(spread.where(~sure).select("line"), "line", "left_semi")
    exact = near.distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return spread.where(sure).select("line").union(
        exact.where(F.col("sites") >= min_sites).select("line"))


def remove_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: its id, the ``text`` left, ``n_lines`` and ``n_removed``.

    Blank lines stay.  A null text stays null.  Repeated rows are treated
    alike; other columns are not read.
    """
    # The key is computed before the lines part, once a row.
    texts = docs.select(row_key(doc_id, text).alias("key"), F.col(site).cast("string").alias("site"),
                        lines_of(text).alias("lines"))
    stands = texts.select("key", "site", F.posexplode("lines").alias("at", "content"))
    stands = checkpointed(stands.where(F.trim(F.regexp_replace("content", r"\s+", "")) != "").select(
        "key", "site", "at", _line_hash("content").alias("line")))
    shared = shared_lines(stands.select("line", "site"), min_sites)
    removed = stands.join(shared, "line", "left_semi").groupBy("key").agg(
        F.collect_set("at").alias("removed"))
    whole_rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("content"),
                             row_key(doc_id, text).alias("row"))
    lines = F.split("content", "\n")

    def without_removed(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # As an element of an array, the lines are split once, not for every line.
    kept = F.transform(F.array(lines), without_removed)[0]
    joined = whole_rows.join(removed, F.col("row").eqNullSafe(F.col("key")), "left")
    return joined.select(
        F.col("id").alias(doc_id), F.when(F.col("removed").isNull(), F.col("content")).otherwise(kept).alias(text),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
