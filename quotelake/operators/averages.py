"""Exponential moving averages along each key's rows, whatever share of the rows a key holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.sequence import running_total

# Usable values per block.  Powers of the decay over one block stay within a
# double for spans of 3 rows or more.
BLOCK = 512
NUMBERING_SECONDS = 7 * 86_400


def exponential_averages(rows: DataFrame, key: str, time: str, value: str, spans: dict[str, int]) -> DataFrame:
    """``rows`` with one average per entry of ``spans``, which maps its name to its span in rows (3 or more).

    ``time`` is unique per key.  The first usable value (finite and above 0)
    starts the average; each later one enters with the weight
    ``2 / (span + 1)``.  Other rows repeat the average before them.

    A key's usable values are cut into blocks that are summed apart from each
    other; only one number per full block is carried on to later blocks.
    """
    usable = F.coalesce((F.col(value) > 0) & (F.col(value) < float("inf")), F.lit(False))
    numbered = running_total(rows.withColumn("_usable", usable), [key], [time], F.col("_usable").cast("int"),
                             "_before", bucket_seconds=NUMBERING_SECONDS)
    # Rows before the first usable value stand alone in block -1.
    last = F.col("_before") + F.col("_usable").cast("int") - 1
    blocks = numbered.withColumn("_last", last).withColumn("_block", F.floor(F.col("_last") / BLOCK))
    place = F.col("_last") - F.col("_block") * BLOCK
    upto = Window.partitionBy(key, "_block").orderBy(time)
    for name, span in spans.items():
        weight = 2 / (span + 1)
        decay = F.lit(1 - weight)
        entering = F.when(F.col("_last") == 0, 1.0).otherwise(weight) * F.col(value).cast("double")
        blocks = blocks.withColumn(
            name, F.sum(F.when(F.col("_usable"), entering * F.pow(decay, -place))).over(upto) * F.pow(decay, place))

    earlier = Window.partitionBy(key).orderBy("_block")
    ends = blocks.where(F.col("_usable") & (place == BLOCK - 1)).select(key, "_block", *spans)
    carried = ends.select(key, (F.col("_block") + 1).alias("_block"), *[
        _folded(F.collect_list(name).over(earlier), (1 - 2 / (span + 1)) ** BLOCK).alias(f"_carried_{name}")
        for name, span in spans.items()])
    return blocks.join(carried, [key, "_block"], "left").select(*rows.columns, *[
        (F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0.0)) * F.pow(F.lit(1 - 2 / (span + 1)), place + 1))
        .alias(name) for name, span in spans.items()])


def _folded(ends: Column, decay: float) -> Column:
    """The average after the last of these blocks, from what each adds by itself."""
    return F.aggregate(ends, F.lit(0.0), lambda average, end: average * decay + end)
