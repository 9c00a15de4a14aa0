"""SimHash near-duplicates, found by covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes.  Fingerprints within ``max_bits`` differing bits are linked.  To find
them, every fingerprint enters ``2**(max_bits + 1) - 1`` tables under a masked
copy of itself.  The masks come from a linear code: bit i has a vector v(i) of
``max_bits + 1`` bits, and table t keeps the bits with an odd number of common
ones in t and v(i).  Any ``max_bits`` vectors leave some t orthogonal to all of
them, so two fingerprints that near agree on everything that table keeps: no
link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.text import row_key
from quotelake.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Hashes whose bits are counted at a time: 64 bytes each.
COUNTED_HASHES = 100_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text; without words it is zero.

    Words are split at ASCII white space, with A to Z in lower case.  A text of
    fewer words than a shingle is one shingle; repeated shingles vote again.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_HASHES):
        bits = np.unpackbits(hashes[i:i + COUNTED_HASHES].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(max_bits: int = MAX_BITS) -> np.ndarray:
    """The bits that each table compares, as 64-bit masks."""
    # The vectors in turn; any assignment covers, an even one keeps half of the bits in each table.
    vectors = np.arange(64, dtype=np.uint64) % np.uint64(2 ** (max_bits + 1) - 1) + np.uint64(1)
    tables = np.arange(1, 2 ** (max_bits + 1), dtype=np.uint64)
    kept = np.bitwise_count(vectors[None, :] & tables[:, None]) % 2
    return (kept.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def bucket_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the distinct fingerprints of one bucket as all near pairs would.

    Walks each component from its first fingerprint and compares only with
    what no walk has reached, so a dense bucket takes few steps and a bucket of
    n fingerprints never gives more than n links.
    """
    links, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count(rest ^ here) <= max_bits
            if near.any():
                links += [(int(here), int(other)) for other in rest[near]]
                queue += list(rest[near])
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints, given as signed 64-bit ``fingerprint``.

    They connect the same fingerprints as all pairs within ``max_bits``.
    """
    masks = covering_masks(max_bits).astype(np.int64).tolist()
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
                       for t, m in enumerate(masks)])
    entries = prints.select("fingerprint", F.inline(tables))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows = None
        for batch in batches:
            rows = batch if open_rows is None else pd.concat([open_rows, batch])
            table, kept = rows["table"].to_numpy(), rows["kept"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (kept[1:] != kept[:-1])])
            yield found(rows["fingerprint"].to_numpy()[:starts[-1]], starts)
            open_rows = rows.iloc[starts[-1]:]  # its bucket may go on in the next batch
        if open_rows is not None:
            yield found(open_rows["fingerprint"].to_numpy(), np.zeros(1, int))

    def found(values: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        ends = np.append(starts[1:], len(values)) if starts[-1] < len(values) else starts[1:]
        several = np.flatnonzero(ends - starts[:len(ends)] > 1)
        values = values.view(np.uint64)
        pairs = [pair for k in several for pair in bucket_links(values[starts[k]:ends[k]], max_bits)]
        return pd.DataFrame(np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (entries.repartition("table", "kept").sortWithinPartitions("table", "kept")
            .select("table", "kept", "fingerprint").mapInPandas(links, "a long, b long").distinct())


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""
    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((simhash(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["id"], "fingerprint": prints.view(np.int64)})

    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInPandas(of_batch, f"doc_id {id_type}, fingerprint long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id reachable over links.  Equal fingerprints
    are linked, those of texts without words too.  Nulls count as empty texts;
    repeated rows stay; a null id is never the smallest of several.
    """
    prints = checkpointed(fingerprints(docs, doc_id, text, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    component = connected_components(near_links(classes.select("fingerprint"), max_bits))
    joined = classes.join(component, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("doc_id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
               shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one of the smallest id.

    All columns stay.  Different texts are told apart whatever their ids, so
    null and repeated ids lose nothing; a null id is kept only where its group
    has no other.  Of rows equal in id and text, one stays.
    """
    texts = docs.select(F.xxhash64(text).alias("_text"), F.col(text).alias("content"))
    groups = near_duplicates(texts, "_text", "content", shingle_words, max_bits).select(
        "_text", F.col("component_id").alias("_group")).distinct()
    # Nulls sort first, so the flag puts them behind all ids.
    first = F.min(F.struct(F.col("key.id").isNull().alias("unnamed"), "key")).alias("first")
    of_text = docs.select(row_key(doc_id, text).alias("key")).groupBy(F.col("key.text").alias("_text")).agg(first)
    firsts = of_text.join(groups, "_text").groupBy("_group").agg(F.min("first").alias("first")).select(
        F.col("first.key").alias("_first"))
    rows = docs.withColumn("_row", row_key(doc_id, text))
    kept = rows.join(firsts, F.col("_row").eqNullSafe(F.col("_first")), "left_semi")
    return kept.dropDuplicates(["_row"]).drop("_row")
