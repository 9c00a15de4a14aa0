"""SimHash groups against a comparison of all pairs."""

import re

import numpy as np
import xxhash

from quotelake.llm import simhash
from quotelake.llm.jobs import near_duplicate_documents
from quotelake.sources.tables import read_table


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows):
    """Smallest reachable id per row, by spreading ids over all near pairs."""
    prints = np.array([f for _, f in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    ids = np.array([i for i, _ in rows])
    while True:
        new = np.where(near, ids[None, :], ids.max()).min(axis=1)
        if (new == ids).all():
            return ids.tolist()
        ids = new


def test_job_matches_all_pairs(spark, data_root):
    for folder in ("odd", "sf0.01"):
        tables = f"{data_root}/{folder}"
        docs = read_table(spark, tables, "documents").select("doc_id", "text").collect()
        prints = [(d.doc_id, fingerprint(d.text)) for d in docs]
        want = sorted((i, f"{f:016x}", g) for (i, f), g in zip(prints, groups(prints)))
        assert any(i != g for i, _, g in want)
        assert sorted(map(tuple, near_duplicate_documents(spark, tables).collect())) == want


def test_every_near_pair_shares_a_table():
    masks, rng = simhash.covering_masks(), np.random.default_rng(3)
    assert len(masks) == 31
    for _ in range(5000):
        differing = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert (masks & np.uint64(differing) == 0).any()


def test_chains_and_random_fingerprints(spark):
    rng = np.random.default_rng(5)
    chain = [(1 << 4 * i) - 1 for i in range(16)]  # each four bits from the next
    dense = [int(7 << 60) + sum(1 << int(b) for b in rng.choice(40, 2)) for _ in range(300)]
    values = sorted({*chain, *dense, *map(int, rng.integers(0, 1 << 63, 200))})
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    links = simhash.near_links(frame)
    assert links.count() <= 31 * len(values)
    from quotelake.llm.components import connected_components
    found = {r.node: r.component for r in connected_components(links).collect()}
    signed = np.array(values, np.uint64).view(np.int64)
    want = groups(list(zip(signed.tolist(), values)))
    assert [found.get(v, v) for v in signed.tolist()] == want


def test_odd_rows(spark):
    long_text = "Lorem ipsum dolor sit amet " * 40_000
    docs = spark.createDataFrame([(3, None, 1), (2, " \n", 1), (5, "a b", 1), (4, "A\tb", 2), (9, long_text, 1),
                                  (8, long_text, 1), (8, long_text, 1)], "doc_id long, text string, component_id int")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(3, 2), (2, 2), (5, 4), (4, 4), (9, 8), (8, 8)}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_lose_no_text(spark):
    docs = spark.createDataFrame([
        (None, "red apples grow on old trees"), (None, "seven ships left the harbour"), (None, "seven ships left the harbour"),
        (1, "rain fell all night long"), (1, "the clock struck two"), (0, "the clock struck two"),
        (7, "red apples grow on old trees"), (None, None)], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_first(docs).collect()]
    assert len(kept) == 5
    assert set(kept) == {(7, "red apples grow on old trees"), (None, "seven ships left the harbour"),
                         (1, "rain fell all night long"), (0, "the clock struck two"), (None, None)}
