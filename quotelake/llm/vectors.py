"""Near-duplicate embeddings, found with one-bit codes after a random rotation.

Each unit vector is rotated at random and reduced to the signs of its
components, which are stored with one correction factor.  They estimate the
inner product with any other vector without bias, and the error has a known
spread.  Only pairs whose estimate, with that error, may reach the threshold are
computed exactly.  Blocks of vectors meet with their codes, so that no list of
pairs is ever written, however many near copies a group has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.session import checkpointed

MIN_COSINE = 0.93
SEED = 29
BLOCK_VECTORS = 2048
# Standard errors that an estimate may be off: under one in ten million pairs is further off.
ERRORS = 6.0
# Pairs computed exactly at a time.
EXACT_PAIRS = 50_000


def rotation(dims: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length one in double precision."""
    units = np.stack(vectors.to_numpy()).astype(np.float64)
    units /= np.abs(units).max(axis=1, keepdims=True)  # squares of extreme values would leave the range
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def rotated(units: np.ndarray, seed: int = SEED) -> np.ndarray:
    return (units @ rotation(units.shape[1], seed)).astype(np.float32)


def encode(units: np.ndarray, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """One-bit codes of unit vectors, eight components a byte, and their correction factors.

    The factor is the inner product of a vector with its own code, of length
    one; dividing by it removes the estimate's bias.
    """
    turned = rotated(units, seed)
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def with_codes(vectors: DataFrame) -> DataFrame:
    """Adds ``code`` and ``factor`` to rows whose ``vector`` is usable."""
    @F.pandas_udf("code binary, factor float")
    def coded(batch: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": None, "factor": np.float32(0)}, index=batch.index)
        for _, same in batch.groupby(batch.map(len)):
            codes, factors = encode(unit_rows(same))
            out.loc[same.index, "code"] = pd.Series([c.tobytes() for c in codes], same.index)
            out.loc[same.index, "factor"] = factors
        return out

    return vectors.withColumn("_coded", coded("vector")).select("*", "_coded.*").drop("_coded")


def near_pairs(codes: np.ndarray, factor: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float,
               seed: int = SEED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors whose inner product reaches ``min_cosine``.

    ``codes`` and ``factor`` are those of ``left``, as :func:`encode` gives them.
    """
    dims = left.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    estimate = (signs @ rotated(right, seed).T) / (factor[:, None] * np.float32(np.sqrt(dims)))
    spread = np.sqrt((1 - min(min_cosine, 1) ** 2) * np.maximum(1 - factor ** 2, 0) / max(dims - 1, 1)) / factor
    a, b = np.nonzero(estimate >= (min_cosine - ERRORS * spread - 1e-5)[:, None])
    for i in range(0, len(a), EXACT_PAIRS):
        x, y = a[i:i + EXACT_PAIRS], b[i:i + EXACT_PAIRS]
        near = np.einsum("ij,ij->i", left[x], right[y]) >= min_cosine
        yield x[near], y[near]


def _usable(vector: Column) -> Column:
    """Not null or empty, no null or non-finite component, not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (F.coalesce(F.size(vector), F.lit(0)) > 0) & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def component_roots(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest row that the pairs ``(x, y)`` connect it with."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[x], root[y]), root.copy()
        for at in (x, y, root[x], root[y]):
            np.minimum.at(new, at, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def compare_blocks(part: pd.DataFrame, min_cosine: float = MIN_COSINE) -> pd.DataFrame:
    """Links between two blocks, or within one: per linked vector ``a`` its count and a root ``b``.

    ``part`` has ``vec_id``, ``vector``, ``code``, ``factor``, ``times`` and
    ``second``, which marks the second block.  Linking each vector to its root connects what all pairs
    would, with no more rows than vectors.
    """
    units, factor = unit_rows(part["vector"]), part["factor"].to_numpy()
    codes = np.stack([np.frombuffer(c, np.uint8) for c in part["code"]])
    ids, times, second = (part[c].to_numpy() for c in ("vec_id", "times", "second"))
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    pairs = [(left[x], right[y]) for x, y in
             near_pairs(codes[left], factor[left], units[left], units[right], min_cosine)]
    x, y = (np.concatenate([p[i] for p in pairs] or [np.zeros(0, int)]) for i in (0, 1))
    if right is left:
        x, y = x[x < y], y[x < y]
    links = np.bincount(x, times[y], len(part)) + np.bincount(y, times[x], len(part))
    root, linked = component_roots(len(part), x, y), links > 0
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": links[linked].astype(np.int64)})


def _block_pairs(vectors: DataFrame) -> DataFrame:
    """Vectors dealt into blocks within their label, and each block sent to its pairs with all blocks."""
    groups = ["label", "dims"]
    counts = vectors.groupBy(groups).agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = vectors.join(counts, groups).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *groups, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "vec_id", "vector", "code", "factor", "times", (F.col("block") > F.col("other")).alias("second"))


def link_vectors(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are compared when their labels are equal and not null and their
    lengths match; vectors that are null, zero or hold null or non-finite
    components link with nothing.  Equal vectors are compared once and counted
    as often as they occur.  ``component_id`` is the smallest id reachable over
    links.  Within a label the work grows with the square of the number of
    different vectors; blocks of ``BLOCK_VECTORS`` bound what a task holds.
    """
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"),
                             F.col(label).alias("label"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = checkpointed(with_codes(rows.where(F.coalesce(usable, F.lit(False))).groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("times"), F.size("vector").alias("dims"))))
    found = checkpointed(
        _block_pairs(classes).groupBy("label", "dims", "low", "high")
        .applyInPandas(lambda part: compare_blocks(part, min_cosine), "a long, b long, links long"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    component = connected_components(found.select("a", "b"))
    linked = (classes.join(counts, F.col("vec_id") == F.col("a"), "left")
              .join(component, F.col("vec_id") == F.col("node"), "left")
              .select("label", "vector",
                      (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    result = rows.join(linked, ["label", "vector"], "left").select(
        F.col("vec_id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
