"""Toxicity: gradient-boosted trees over a few dense features of each text.

The lexicon is learned from labelled documents: words and word beginnings that
mostly toxic texts use, so inflected forms count too.  Features are its density,
how near its words stand to a second-person pronoun, and the rates of capitals,
punctuation and disguised spelling.  Isotonic regression on documents that the
trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.labelled import remainder, training_sample
from quotelake.session import checkpointed

HELD_OUT = (5, 0)
MIN_SCORE = 0.5
# Labelled documents that training may use; the trees see only their features.
MAX_TRAINING_ROWS = 12_000
# A term must stand in this many toxic texts.
MIN_TEXTS = 3
MIN_RATIO = 20.0
# What the ratio must reach at the lower end of its confidence interval, so many standard errors down.
SURE_RATIO = 5.0
ERRORS = 1.645
STEMS = (4, 5, 6)
# Words this near a pronoun are taken as addressed to someone.
NEAR_WORDS = 5
SEED = 13

SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch ihr tu te toi ton vous votre "
    "tú ti tus usted ustedes vosotros".split())
# Digits and signs written in place of letters, and everything that ends a word.
_LIKE = dict(zip("013457@$", "oieastas"))
_FOLD = str.maketrans({**{c: " " for c in string.punctuation}, **_LIKE})
_DISGUISED = re.compile(r"[^\W\d_][0134579@$*][^\W\d_]")

FEATURES = ("density", "hits", "addressed", "capitals", "punctuation", "disguised")


def folded_words(text: str) -> list[str]:
    """Lower-case words with look-alike signs read as letters."""
    return text.lower().translate(_FOLD).split()


def terms_of(word: str) -> set[str]:
    """A word and its beginnings, marked with ``*``."""
    return {word, *(word[:n] + "*" for n in STEMS if len(word) >= n)}


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Terms whose share of toxic texts is ``MIN_RATIO`` times that of the others, from ``content`` and ``label``.

    The lower confidence bound (Wilson) of a term's toxic rate guards against
    chance.  It rests on the texts that use the term, so rare terms count too.
    All terms that pass are kept; the bounded sample bounds their number.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["content"]:
                counts = Counter(t for text in texts for t in set().union(*map(terms_of, set(folded_words(text)))))
                yield pd.DataFrame({"term": list(counts), "label": int(label), "n": list(counts.values())})

    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    counts = sample.mapInPandas(counted, "term string, label int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other"))
    n, z2 = F.col("toxic") + F.col("other"), ERRORS ** 2
    spread = ERRORS * F.sqrt(F.col("toxic") * F.col("other") / n + z2 / 4)
    sure = (F.col("toxic") + z2 / 2 - spread) / (n + z2)
    telling = counts.where((F.col("toxic") >= MIN_TEXTS)
                           & (sure * (other + 1) >= SURE_RATIO * (toxic + 1) * (1 - sure))
                           & (F.col("toxic") * (other + 1) >= MIN_RATIO * (toxic + 1) * (F.col("other") + 0.5)))
    return frozenset(r.term for r in telling.select("term").collect())


def text_features(text: str | None, lexicon: frozenset[str], known: dict[str, bool]) -> tuple[float, ...]:
    """The values of ``FEATURES``; all zero for a text without words.  ``known`` remembers words between texts."""
    text = text or ""
    words = folded_words(text)
    if not words:
        return (0.0,) * len(FEATURES)
    for word in set(words).difference(known):
        known[word] = not lexicon.isdisjoint(terms_of(word))
    hits = [i for i, word in enumerate(words) if known[word]]
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR_WORDS, 0):i + NEAR_WORDS + 1]) for i in hits)
    letters = max(len(text), 1)
    plain = text.encode("ascii", "ignore")
    capitals = len(plain) - len(plain.translate(None, string.ascii_uppercase.encode()))
    marks = len(plain) - len(plain.translate(None, string.punctuation.encode()))
    return (len(hits) / len(words), float(len(hits)), addressed / len(words), capitals / letters,
            marks / letters, len(_DISGUISED.findall(text)) / len(words))


def with_features(rows: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """Adds the vector ``features`` of ``content``."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, bool] = {}
        for batch in batches:
            yield pd.DataFrame([text_features(t, shared.value, known) for t in batch], columns=FEATURES)
            if len(known) > 500_000:  # about 50 MB
                known.clear()

    wide = rows.withColumn("measured", measured("content")).select("*", "measured.*")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(wide).drop(
        "measured", *FEATURES)


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   max_rows: int = MAX_TRAINING_ROWS,
                   ) -> tuple[frozenset[str], GBTClassificationModel, IsotonicRegressionModel] | None:
    """Lexicon, trees and calibration; None unless both parts of the sample hold both labels."""
    sample = checkpointed(training_sample(docs, labels, "toxic", *HELD_OUT, max_rows, doc_id, text)
                          .where(F.col("label").isin(0, 1))
                          .withColumn("part", F.pmod(F.xxhash64("content"), F.lit(4))))
    # The lexicon comes from two parts, the trees from a third, the calibration from the fourth.
    kinds = sample.groupBy((F.col("part") < 2).alias("a"), (F.col("part") == 2).alias("b"), "label").count()
    if kinds.count() < 6:
        return None
    lexicon = learn_lexicon(sample.where("part < 2"))
    rows = checkpointed(with_features(sample.where("part >= 2"), lexicon)
                        .select("part", F.col("label").cast("double").alias("label"), "features").coalesce(2))
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=SEED).fit(rows.where("part = 2"))
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        _margin(trees, rows.where("part = 3")).select("margin", "label"))
    return lexicon, trees, calibration


def toxicity_report(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` (the chance that it is toxic) and ``predicted``.

    Only the text counts.  Null texts are empty; without enough labels to
    learn from, every score is 0.
    """
    held_out = (remainder(doc_id, HELD_OUT[0]) == HELD_OUT[1]).alias("held_out")
    rows = docs.select(F.col(doc_id), held_out, F.col(text).alias("content"))
    model = learn_toxicity(docs, labels, doc_id, text, max_rows)
    if model is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        lexicon, trees, calibration = model
        scored = calibration.transform(_margin(trees, with_features(rows, lexicon)))
    return scored.select(doc_id, "held_out", "score", _predicted(F.col("score")))


def _predicted(score: Column) -> Column:
    return (score >= MIN_SCORE).cast("int").alias("predicted")
