"""Bounded training samples: labelled documents that a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int,
                    max_rows: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(content, label)`` of at most ``max_rows`` labelled documents, each text once.

    Documents of the fold ``held_out`` are left out.  Which labels are taken
    depends on a hash of their ids alone.  Null labels, ids and texts teach nothing.
    """
    known = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isNotNull() & (remainder("_id", parts) != held_out))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    # At most max_rows narrow rows are broadcast.
    found = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("content")).join(
        F.broadcast(known), "_id")
    return found.where(F.col("content").isNotNull()).dropDuplicates(["content"]).select("content", "label")
