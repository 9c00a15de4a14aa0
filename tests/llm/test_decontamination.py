"""Benchmark passages in documents, against a plain-Python scan."""

import hashlib
import re

from quotelake.llm import decontamination as dec
from quotelake.llm.jobs import benchmark_leaks
from quotelake.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    rows = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(rows, key=str)


def test_job_matches_scan(spark, data_root):
    for folder in ("odd", "sf0.001"):
        tables = f"{data_root}/{folder}"
        docs = read_table(spark, tables, "documents").select("doc_id", "text").collect()
        items = read_table(spark, tables, "benchmark").select("item_id", "text").collect()
        want = expected(docs, items)
        assert sum(r[-1] for r in want) > 0
        assert sorted(map(tuple, benchmark_leaks(spark, tables).collect()), key=str) == want


PASSAGE = "one two three four five six seven eight nine ten eleven"


def small(spark):
    docs = spark.createDataFrame([
        (1, f"Before. {PASSAGE.upper()}, after", "a"), (1, f"Before. {PASSAGE.upper()}, after", "b"),
        (2, "Short ITEM here", "c"), (3, None, "d"), (4, "", "e"), (None, f"x {PASSAGE}", None),
        (5, "one two three four five six seven eight nine", "f"), (6, "word " * 30_000, "g"),
        (7, "ends in a short item", "h")],
        "doc_id long, text string, n_words string")
    bench = spark.createDataFrame([(7, PASSAGE), (8, "short item"), (8, "short item"), (9, None), (10, "!?")],
                                  "item_id long, text string")
    return docs, bench


def test_short_items_nulls_and_repeated_rows(spark):
    docs, bench = small(spark)
    got = dec.contamination_report(docs, bench).collect()
    rows = [(d["doc_id"], d["text"]) for d in docs.collect()]
    want = expected(rows, [tuple(r) for r in bench.collect()])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, len(r["items"])) for r in got), key=str) == [r[:4] for r in want]


def test_removal_of_documents_and_of_spans(spark):
    docs, bench = small(spark)
    kept = dec.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    cut = {r["n_words"]: r["text"] for r in dec.remove_spans(docs, bench).collect()}
    assert cut["a"] == cut["b"] == "Before, after"
    assert (cut["c"], cut["d"], cut["e"], cut[None]) == (" here", None, "", "x")
    assert cut["g"] == "word " * 30_000


def test_large_benchmarks_are_joined_without_broadcast(spark, monkeypatch):
    docs, bench = small(spark)
    want = sorted(map(str, dec.contamination_report(docs, bench).collect()))
    monkeypatch.setattr(dec, "MAX_BROADCAST_WINDOWS", 0)
    assert sorted(map(str, dec.contamination_report(docs, bench).collect())) == want


def test_items_of_several_lengths_need_one_pass_over_the_texts(spark):
    docs, bench = small(spark)
    plan = dec.find_leaks(docs, bench)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("posexplode(") == 1


def test_empty_tables(spark):
    docs, bench = small(spark)
    assert dec.contamination_report(docs.limit(0), bench).count() == 0
    assert not any(r.contaminated for r in dec.contamination_report(docs, bench.limit(0)).collect())


def test_every_character_joins_or_parts_words(spark):
    texts = [f"a{chr(c)}b" for c in [*range(256), 0x212A, 0x1F600]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, f"A{t[1]}B") for i, t in enumerate(texts)], "item_id long, text string")
    report = dec.contamination_report(docs, bench)
    assert {r.doc_id: (r.n_words, r.n_hit) for r in report.collect()} == {
        i: (len(words(t)), len(words(t))) for i, t in enumerate(texts)}
    # Ranges in a pattern are slow to test.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert r"\x00" in plan and not re.search(r"\\x\w\w-", plan)
