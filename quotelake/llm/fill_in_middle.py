"""Fill-in-the-middle: documents cut at two boundaries and put in another order.

A model that sees prefix and suffix first learns to write what belongs between.
Cuts fall between units of text only.  The places where units end are a
compressed set of offsets in containers of 65,536 each; a cut finds its
container by the number of offsets before it, then the offset inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import whole

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# In percent: documents rearranged, and of those the ones that put the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
CONTAINER = 1 << 16
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


class OffsetArray:
    """A container of few offsets: the offsets themselves, 16 bits each."""

    def __init__(self, low: np.ndarray):
        self._low = low.astype(np.uint16)
        self.size = self._low.nbytes

    def select(self, k: int) -> int:
        return int(self._low[k])


class OffsetBitmap:
    """A container of many offsets: a bit for each place, and the ones before each word of bits."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(CONTAINER, bool)
        bits[low] = True
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._before = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        self.size = self._words.nbytes

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self._before, k, side="right"))
        k -= int(self._before[word - 1]) if word else 0
        inside = np.unpackbits(self._words[word:word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(inside)[k])


class OffsetRuns:
    """A container of offsets that follow one another: the first of each run and the offsets before it."""

    def __init__(self, low: np.ndarray):
        first = np.flatnonzero(np.r_[True, np.diff(low) != 1])
        self._start, self._before = low[first].astype(np.uint16), first
        self.size = 2 * self._start.nbytes

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self._before, k, side="right")) - 1
        return int(self._start[run]) + k - int(self._before[run])


class BoundarySet:
    """A set of ascending offsets, each container in the form that takes the least memory."""

    def __init__(self, offsets: np.ndarray):
        containers = offsets // CONTAINER
        first = np.flatnonzero(np.r_[True, np.diff(containers) != 0][:len(offsets)])
        self._high = containers[first]
        self._upto = np.r_[first[1:], len(offsets)]
        self._containers = [self._smallest(part % CONTAINER) for part in np.split(offsets, first[1:])] if len(first) else []

    @staticmethod
    def _smallest(low: np.ndarray):
        runs = 1 + np.count_nonzero(np.diff(low) != 1)
        if 4 * runs < min(2 * len(low), CONTAINER // 8):
            return OffsetRuns(low)
        return OffsetArray(low) if 2 * len(low) <= CONTAINER // 8 else OffsetBitmap(low)

    def __len__(self) -> int:
        return int(self._upto[-1]) if self._containers else 0

    def select(self, k: int) -> int:
        """The offset with ``k`` others before it."""
        at = int(np.searchsorted(self._upto, k, side="right"))
        before = int(self._upto[at - 1]) if at else 0
        return int(self._high[at]) * CONTAINER + self._containers[at].select(k - before)


def unit_boundaries(text: str) -> BoundarySet:
    """Where the units of a text begin and end, from 0 to its length, in code points.

    A unit is a word with the white space before it; white space at the end is one more.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    word = ~np.isin(points, WHITE_SPACE)
    ends = np.flatnonzero(word & ~np.r_[word[1:], False]) + 1
    tail = [len(points)] if len(points) and not word[-1] else []
    return BoundarySet(np.r_[0, ends, tail].astype(np.int64))


def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Units of each text, and where two of their boundaries lie, from texts and two drawn numbers."""
    for texts, a, b in batches:
        found = []
        for text, x, y in zip(texts, a, b):
            bounds = unit_boundaries(text)
            low, high = sorted((x % len(bounds), y % len(bounds)))
            found.append((len(bounds) - 1, bounds.select(low), bounds.select(high)))
        yield pd.DataFrame(found, columns=["n", "low", "high"])


def rearrange(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED,
              rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document row: its id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, the text as it was.  Empty texts and texts that hold
    one of the marks stay plain.  Cuts and form depend on the seed and the id
    alone, so repeated ids share them; a null id counts as an empty one, a null
    text as empty.  No other column is read.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(doc_id).alias("id"), whole(text).alias("content"), digest.alias("digest")).select(
        "id", "content", *[h.alias(f"h{i}") for i, h in enumerate(drawn, 1)])
    cut = rows.withColumn("cut", F.pandas_udf(_cuts, "n int, low int, high int")("content", "h1", "h2"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.col("content").contains(mark)
    form = (F.when((F.col("content") == "") | marked | (F.col("h3") % 100 >= rearranged), "plain")
            .when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    parts = cut.select("id", "content", "cut.*", form.alias("form"))
    prefix = F.expr("substring(content, 1, low)")
    middle = F.expr("substring(content, low + 1, high - low)")
    suffix = F.expr("substring(content, high + 1)")
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("content")))
    moved = F.col("form") != "plain"
    return parts.select(F.col("id").alias(doc_id), F.col("n").cast("long").alias("n"), "form", F.when(moved, F.col("low")).cast("long").alias("prefix_chars"),
                        F.when(moved, F.col("high") - F.col("low")).cast("long").alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given, from its ``output`` and ``form``."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
