"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight, but no more than a given
number of repetitions of what it holds; what is cut off goes to the others by
weight until no source is above its cap.  Documents are then repeated as often
as all of their source fits, and the rest is filled with documents in a seeded
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.text import row_key, whole
from quotelake.session import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
SEED = 17
# Sources whose plans, of about 100 bytes, are broadcast; more are joined by shuffling.
MAX_BROADCAST_SOURCES = 100_000


def size_of(text: str) -> Column:
    """White-space separated words of a text column; null has none."""
    return F.regexp_count(whole(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def water_fill(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
               max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``: the words each source gives to the mix.

    Sources in code-point order, null last, take the weights in turn.  Sorted
    by how soon they fill up, the capped sources come first, and each place in
    that order gives a level for the others; the highest level is the one at
    which no source is above its cap.  One row per source passes through
    these windows, never the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = (sources.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    levels = capped.withColumn("level", left / F.sum("weight").over(onward))
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size",
        F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def mixing_plan(measured: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How to sample each source, from one row per document with ``source``, ``place`` and ``size``.

    ``copies`` is how often the whole source is taken.  Documents whose
    ``place`` in the seeded order is below ``cut`` are taken once more, and
    ``share`` of those at ``cut``.  The cut is found in a histogram of places,
    then among the few documents of one bin, so no source is ever sorted whole.
    """
    bin_of = F.shiftright("place", 48)
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(water_fill(totals, weights, max_epochs)
                           .withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
                           .withColumn("copies", F.floor("ratio"))
                           .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")))

    def crossing(sums: DataFrame, by: str, rest: str) -> DataFrame:
        """Where the running sum of ``size`` along ``by`` reaches ``rest``, and the sum before."""
        upto = Window.partitionBy("source").orderBy(by)
        return (sums.withColumn("after", F.sum("size").over(upto))
                .where((F.col("after") >= F.col(rest)) & (F.col("after") - F.col("size") < F.col(rest)))
                .withColumn("left", F.col(rest) - F.col("after") + F.col("size")))

    def on_source(rows: DataFrame, small: DataFrame, how: str = "inner") -> DataFrame:
        small = small.withColumnRenamed("source", "_source")
        return rows.join(small, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")

    bins = measured.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("size"))
    edge = crossing(on_source(bins, targets.select("source", "rest")), "bin", "rest").select(
        "source", F.col("bin").alias("edge"), "left")
    inside = on_source(measured, edge).where(bin_of == F.col("edge"))
    places = inside.groupBy("source", "place").agg(F.sum("size").alias("size"),
                                                   F.first("left").alias("left_over"))
    cut = crossing(places, "place", "left_over").select(
        "source", F.col("place").alias("cut"), (F.col("left") / F.col("size")).alias("share"))
    return on_source(targets.select("source", "source_size", "target", "copies"), cut, "left")


def place_of(doc_id: str, text: str, seed: int = SEED) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), row_key(doc_id, text))


def taken_words(size: Column) -> Column:
    """Words taken of a document beside its source's plan; at the cut, a part of it."""
    more = F.when(F.col("place") < F.col("cut"), size).when(
        F.col("place") == F.col("cut"), F.floor(size * F.col("share"))).otherwise(0)
    return (F.col("copies") * size + F.coalesce(more, F.lit(0))).cast("long")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row with its source's plan; up to ``MAX_BROADCAST_SOURCES``, no document is shuffled for it."""
    plan = checkpointed(plan.withColumnRenamed("source", "_source"))
    if plan.count() <= MAX_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
               weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
               seed: int = SEED) -> DataFrame:
    """One row per document: ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    Each source's ``taken`` adds up to its target but for rounding.  Documents
    that are equal in id and text share a place, and at the cut share what is
    left.  The result depends on the rows and the seed alone.
    """
    measured = checkpointed(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        place_of(doc_id, text, seed).alias("place"), size_of(text).alias("size")))
    planned = _with_plan(measured, mixing_plan(measured, weights, max_epochs))
    return planned.select(F.col("doc_id").alias(doc_id), "size", "source_size", "target",
                          taken_words(F.col("size")).alias("taken"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """The mixed corpus: ``docs`` with each row repeated, or left out, as the plan says.

    Rows stay whole: the document at a source's cut is taken when at least
    half of it is due.  All columns stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                       place_of(doc_id, text, seed).alias("place"))
    measured = checkpointed(docs.select(F.col(source).alias("source"),
                                        place_of(doc_id, text, seed).alias("place"),
                                        size_of(text).alias("size")))
    planned = _with_plan(rows, mixing_plan(measured, weights, max_epochs))
    again = (F.col("place") < F.col("cut")) | (
        (F.col("place") == F.col("cut")) & (F.col("share") >= 0.5))
    copies = (F.col("copies") + F.coalesce(again, F.lit(False)).cast("int")).cast("int")
    return planned.select("row", F.explode(F.array_repeat(F.lit(1), copies)).alias("_")).select("row.*")
