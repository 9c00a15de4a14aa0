"""Quality classifier: supervised subword embeddings.

Every word and every character n-gram of a text has a learned vector, found by
hashing.  A document is the average of its vectors, and a softmax over two
outputs gives the chance that it is good.  The vectors are trained on a bounded
sample of labelled documents by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.labelled import remainder, training_sample

HELD_OUT = (4, 2)
MIN_SCORE = 0.7
# Labelled documents that training may use, all on the driver as hashed counts of at most 0.5 MB each.
MAX_TRAINING_ROWS = 1500
BUCKET_BITS = 16
NGRAM_BYTES = 4
DIMENSIONS = 8
EPOCHS = 4
LEARNING_RATE = 2.0
SEED = 11
# Text that is hashed at a time.  A longer text is hashed in pieces that overlap.
HASHED_BYTES = 1 << 20

_ODD32 = np.uint32(0x9E3779B1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Powers of an odd number and of its inverse modulo 2**64, for the hashes of words.
_BASE = 0x100000001B3
_POWERS, _INVERSES = (np.cumprod(np.full(HASHED_BYTES + 64, b, np.uint64))
                      for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def features(data: np.ndarray, own: int) -> np.ndarray:
    """The buckets of the n-grams, words and word pairs that begin in the first ``own`` bytes of UTF-8 text.

    Words stand between bytes up to the space.  N-grams cover ``NGRAM_BYTES``
    bytes: that many characters in ASCII text, fewer in others.  The hash of a
    pair is the exclusive or of both words', so all doubled words share one vector.
    """
    found = []
    if len(data) >= NGRAM_BYTES:
        n = min(len(data) - NGRAM_BYTES + 1, own)
        grams = sum(data[i:i + n].astype(np.uint32) << np.uint32(8 * i) for i in range(NGRAM_BYTES))
        found.append((grams * _ODD32) >> np.uint32(32 - BUCKET_BITS))
    inside = data > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * _POWERS[:len(data)], dtype=np.uint64)]
        words = (sums[ends] - sums[starts]) * _INVERSES[starts]  # the same wherever a word stands
        words = np.r_[words, words[1:] ^ words[:-1]][np.r_[starts, starts[:-1]] < own]
        found.append((words * _ODD) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)


def pieces(text: str | None) -> Iterator[np.ndarray]:
    """The bytes of a text, ``HASHED_BYTES`` at a time and what features begun there may need."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(data), HASHED_BYTES):
        yield data[at:at + HASHED_BYTES + 64]


def count_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text fills, and the share of its features in each; the last bucket is in all."""
    counts = np.zeros((1 << BUCKET_BITS) + 1)
    counts[-1] = 1
    for data in pieces(text):
        counts[:-1] += np.bincount(features(data, HASHED_BYTES), minlength=1 << BUCKET_BITS)
    filled = np.flatnonzero(counts)
    return filled, counts[filled] / counts.sum()


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """What each bucket adds to the log-odds of label 1, once all vectors are learned.

    The output layer is linear, so the difference of its two rows, applied to
    every vector beforehand, lets a document be scored by one number a feature.
    """
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-1, 1, ((1 << BUCKET_BITS) + 1, DIMENSIONS)) / DIMENSIONS
    vectors = vectors.astype(np.float32)
    output, steps = np.zeros((DIMENSIONS, 2)), EPOCHS * max(len(samples), 1)
    for step in range(EPOCHS * len(samples)):
        if step % len(samples) == 0:
            order = rng.permutation(len(samples))
        i = order[step % len(samples)]
        filled, share = samples[i]
        hidden = share @ vectors[filled]
        scores = hidden @ output
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[int(labels[i] == 1)] -= 1
        rate = LEARNING_RATE * (1 - step / steps)
        back = output @ error
        output -= rate * np.outer(hidden, error)
        # The step of a vector grows with the number of features that share the average.
        vectors[filled] -= rate * np.outer(share / share.max(), back)
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float64)


def score(text: str | None, odds: np.ndarray) -> float:
    """The chance of label 1 for a text."""
    total, n = odds[-1], 1
    for data in pieces(text):
        buckets = features(data, HASHED_BYTES)
        total, n = total + odds[buckets].sum(), n + len(buckets)
    return float(1 / (1 + np.exp(-np.clip(total / n, -50, 50))))


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """The trained log-odds table, from labels outside the held-out fold; all zero if none can be used."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [count_features(t) for t in batch["content"]]
            yield pd.DataFrame({"label": batch["label"],
                                "filled": [f.astype(np.int32).tobytes() for f, _ in found],
                                "share": [s.astype(np.float32).tobytes() for _, s in found]})

    sample = training_sample(docs, labels, "quality", *HELD_OUT, max_rows, doc_id, text)
    rows = sample.mapInPandas(counted, "label int, filled binary, share binary").toPandas()
    if (rows["label"] == 1).nunique() < 2:  # one kind alone tells nothing apart
        return np.zeros((1 << BUCKET_BITS) + 1)
    rows = rows.sort_values(["filled", "share", "label"], ignore_index=True)  # the same order on every run
    return train([(np.frombuffer(f, np.int32), np.frombuffer(s, np.float32))
                  for f, s in zip(rows["filled"], rows["share"])], rows["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``score``, the chance that a document is good; replaces a column of that name.

    Only the text counts.  Null and empty texts get the score of a document
    without features; without usable labels of both kinds every score is 0.5.
    """
    return _with_score(docs, learn_quality(docs, labels, doc_id, text, max_rows), text)


def _with_score(docs: DataFrame, learned: np.ndarray, text: str) -> DataFrame:
    odds = docs.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t, odds.value) for t in texts], dtype="float64")

    return docs.withColumn("score", scored(F.col(text)))


def quality_report(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` and ``predicted``."""
    scored = score_quality(docs.select(doc_id, text), labels, doc_id, text)
    return scored.select(doc_id, (remainder(doc_id, HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that score below ``MIN_SCORE``; all columns stay.

    Without usable labels of both kinds nothing is known against any document, and all stay.
    """
    learned = learn_quality(docs, labels, doc_id, text)
    if not learned.any():
        return docs
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("content"))
    return _with_score(rows, learned, "content").where(F.col("score") >= MIN_SCORE).select("row.*")
