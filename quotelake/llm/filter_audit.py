"""Filter audits: what each quality filter removes, in every order that filters could run in.

A document's failures are a mask with a bit for each filter, so a corpus comes
down to the number of documents per part and mask.  A walk through all sets of
filters switches one on or off at a time, in Gray-code order, and keeps for each
mask the number of active filters that it fails: documents go when it leaves
zero and return when it reaches zero again.  The survivors of every set give
each step of every order by a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import whole
from quotelake.session import checkpointed

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SIGNS = r"[#$%&*|]"
REPEATED = "E"
MEASURES = ("documents", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: short, repetitive, shouting, or full of signs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < MIN_WORDS,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
            "C": capitals.cast("long") * 100 > F.length(text).cast("long") * MAX_CAPITALS_PERCENT,
            "D": text.rlike(SIGNS)}


def failure_cells(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """``part``, ``mask`` and the number of ``documents``, ``good`` and ``toxic`` ones.

    Bit i of the mask is set where filter i fails; the last filter fails a text
    that stands under a smaller id too, told by its SHA-256.  Rows that share
    the smallest id all pass it.  A null id is smaller than none and has no
    labels.  Null texts and parts are empty; repeated labels count if any says so.
    """
    content = F.col("content")
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(content).values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask + bit
    rows = checkpointed(docs.select(F.col(doc_id).alias("id"), whole(part).alias("part"), whole(text).alias("content"))
                        .select("id", "part", F.unhex(F.sha2(content, 256)).alias("digest"), mask.alias("mask")))
    repeated = rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where(
        "last_id > first_id").select("digest", "first_id")
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    again = F.when(F.col("id") > F.col("first_id"), 1 << len(bits)).otherwise(0)
    return rows.join(repeated, "digest", "left").join(known, "id", "left").groupBy(
        "part", (F.col("mask") + again).alias("mask")).agg(
        F.count("*").alias("documents"), *[F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in MEASURES[1:]])


def surviving(cells: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``cells[mask, ...]`` under each set of active filters, indexed by the set's bits."""
    masks = np.arange(1 << filters)
    active_failures = np.zeros(1 << filters, int)
    left, active = cells.sum(axis=0), 0
    states = np.empty_like(cells)
    states[0] = left
    for step in range(1, 1 << filters):
        switched = step & -step  # the one bit in which this Gray code differs from the last
        active ^= switched
        fails = (masks & switched) > 0
        passed = active_failures == 0
        active_failures[fails] += 1 if active & switched else -1
        passes = active_failures == 0
        left = left - cells[passed & ~passes].sum(axis=0) + cells[passes & ~passed].sum(axis=0)
        states[active] = left
    return states


def audit_steps(cells: np.ndarray, names: str) -> pd.DataFrame:
    """Every step of every order of the filters ``names``, from ``cells[mask, measure]``."""
    states, everything = surviving(cells, len(names)), (1 << len(names)) - 1
    failing = [states[0, 0] - states[1 << f, 0] for f in range(len(names))]
    alone = [states[everything ^ 1 << f, 0] - states[everything, 0] for f in range(len(names))]
    steps, shapley = [], [0] * len(names)
    for order in permutations(range(len(names))):
        active, label = 0, "".join(names[f] for f in order)
        for step, f in enumerate(order, 1):
            before, active = states[active], active | 1 << f
            removed, good, toxic = before - states[active]
            shapley[f] += removed
            steps.append((label, step, f, states[active, 0], removed, failing[f] - removed, alone[f], good, toxic))
    found = pd.DataFrame(steps, columns=["filter_order", "step", "shapley", *COUNTS[:-1]])
    found["shapley"] = np.array(shapley)[found["shapley"]]
    return found


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` with the counts named in ``COUNTS``.

    Filters run from left to right.  ``kept`` is what is left after the step,
    ``removed`` what it takes; ``redundant`` fails its filter but went earlier,
    ``unique_fails`` fails nothing else; ``good_lost`` and ``toxic_lost`` are
    labelled so among the removed; ``shapley`` adds up what the filter removes
    over all orders.  An empty table has no parts.
    """
    names = "ABCD" + REPEATED

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, cells in zip(batch["part"], batch["cells"]):
                table = np.zeros((1 << len(names), len(MEASURES)), np.int64)
                for cell in cells:
                    table[cell["mask"]] = [cell[m] for m in MEASURES]
                yield audit_steps(table, names).assign(part=name)

    # At most one cell per mask: 32 for a part of any size.
    parts = failure_cells(docs, labels, doc_id, text, part).groupBy("part").agg(
        F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    columns = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return parts.mapInPandas(steps, columns)
