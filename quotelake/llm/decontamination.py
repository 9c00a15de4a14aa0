"""Benchmark decontamination: find and remove benchmark passages in training text.

Benchmark items become windows of consecutive normalised words.  A hash table
of the windows is broadcast, every window of every document is looked up in
it, and a hit counts once its words equal the item's.  The documents' words
stay in the JVM throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import ascii_lower, row_key, whole
from quotelake.session import checkpointed

# A word: digits, letters and everything beyond ASCII.  The characters between words are listed one
# by one: Java's patterns look single characters up in a table, but try the ranges of a class in turn.
BETWEEN_WORDS = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
SEPARATORS = f"[{BETWEEN_WORDS}]"
WORD = f"[^{BETWEEN_WORDS}]+"
WINDOW_WORDS = 10
# About 200 bytes a window: a broadcast table of at most 40 MB.  Larger
# benchmarks are joined by shuffling the hashes instead.
MAX_BROADCAST_WINDOWS = 200_000


def words_of(text: str) -> Column:
    """The normalised words of a text column; null and wordless texts give an empty array."""
    return F.filter(F.split(ascii_lower(whole(text)), SEPARATORS + "+"), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``width``, ``hash``, ``window_words``, ``items`` (ids as text).

    An item shorter than a window is one window; an item without words, none.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"),
                             words_of(text).alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    cut = items.select("item", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, width))).alias("window_words"))
    return cut.groupBy("window_words").agg(F.collect_set("item").alias("items")).select(
        F.size("window_words").alias("width"), F.xxhash64("window_words").alias("hash"),
        "window_words", "items")


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               window: int = WINDOW_WORDS) -> DataFrame:
    """One row for each text that holds a benchmark window.

    Columns: ``key`` (id and text hash, as :func:`row_key` makes it), ``spans``
    (hit word positions, counted from 0, end exclusive, sorted, may overlap)
    and ``items`` (sorted ids as text).  Repeated rows share one result; a
    null text has no words; other columns of ``docs`` are not read.
    """
    windows = checkpointed(benchmark_windows(benchmark, text=text, window=window))
    sizes = {r.width: r["count"] for r in windows.groupBy("width").count().collect()}
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    words = docs.select(row_key(doc_id, text).alias("key"), words_of(text).alias("words"))
    at = words.select("key", "words", F.posexplode("words").alias("start", "_word"))
    # Near the end of a text, a wide slice is cut short and repeats a narrower one.
    here = F.explode(F.array(*[F.slice("words", F.col("start") + 1, width) for width in sorted(sizes) or [window]]))
    hits = (at.select("key", "start", here.alias("here")).withColumn("hash", F.xxhash64("here"))
            .join(windows, "hash").where(F.col("here") == F.col("window_words"))
            .select("key", F.struct("start", (F.col("start") + F.size("here")).alias("end")).alias("span"), "items"))
    return hits.groupBy("key").agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def covered(spans: Column) -> Column:
    """How many positions the sorted, possibly overlapping spans cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["upto"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"),
                        F.greatest(state["upto"], span["end"]).alias("upto"))

    return F.aggregate(spans, start, add, lambda s: s["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                         text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document row: its id, ``n_words``, ``n_hit``, ``items`` and ``contaminated``."""
    leaks = find_leaks(docs, benchmark, doc_id, text, window)
    every = docs.select(row_key(doc_id, text).alias("row"),
                        F.regexp_count(whole(text), F.lit(WORD)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    joined = every.join(leaks, F.col("row").eqNullSafe(F.col("key")), "left")
    return joined.select(
        F.col("row.id").alias(doc_id), "n_words",
        F.coalesce(covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.col("key").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                      text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; all columns stay."""
    leaks = find_leaks(docs, benchmark, doc_id, text, window).select("key")
    return docs.join(leaks, row_key(doc_id, text).eqNullSafe(leaks["key"]), "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                 text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the hit words cut out of each text, with what stands before each of them."""
    leaks = find_leaks(docs, benchmark, doc_id, text, window).select("key", "spans")
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"{SEPARATORS}*{WORD}"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists(
        "_leak.spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    tail = F.regexp_extract(F.col(text), SEPARATORS + r"*\z", 0)
    cleaned = F.when(F.col("_leak").isNull(), F.col(text)).otherwise(
        F.concat(F.array_join(kept, ""), tail))
    joined = docs.join(leaks.select(F.struct("key", "spans").alias("_leak")),
                       row_key(doc_id, text).eqNullSafe(F.col("_leak.key")), "left")
    return joined.withColumn(text, cleaned).select(docs.columns)
