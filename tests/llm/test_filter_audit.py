"""Filter audits against running every order of the filters, one after another."""

from itertools import permutations

import pytest

from quotelake.llm.filter_audit import audit_filters
from quotelake.llm.jobs import filter_interactions
from quotelake.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"


def words_of(text):
    for c in SPACE[1:]:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def expected(docs, labels):
    """Rows of the audit from ``(doc_id, source, text)`` and ``(doc_id, quality, toxic)``."""
    first, good, toxic = {}, {r[0] for r in labels if r[1] == 1}, {r[0] for r in labels if r[2] == 1}
    for doc_id, _, text in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = {}
    for doc_id, source, text in docs:
        text = text or ""
        words = words_of(text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": doc_id is not None and doc_id > first[text]}
        known = doc_id is not None
        parts.setdefault(source or "", []).append(
            ({f for f, bad in failed.items() if bad}, known and doc_id in good, known and doc_id in toxic))
    out = set()
    for part, rows in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                steps.append((f, ("".join(order), step, len(left), len(gone), sum(f in r[0] for r in rows) - len(gone),
                                  sum(r[0] == {f} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone))))
        out |= {(part, *s, shapley[f]) for f, s in steps}
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_running_the_filters(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text").collect()
    labels = read_table(spark, tables, "labels").select("doc_id", "quality", "toxic").collect()
    got = [tuple(r) for r in filter_interactions(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(docs, labels)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "s", long), (2, "s", long), (2, "s", long), (None, "s", long), (3, None, long), (4, "", None), (5, "t", ""),
            (6, "t", "SHOUTING " * 100), (7, "t", "a$b"), (8, "t", "x\x0by " * 200_000), (9, "u", long + " é|"), (1, "u", long)]
    labels = [(1, 1, 0), (1, 0, 1), (2, 1, None), (None, 1, 1), (6, None, 1)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, mask int, part string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit_filters(docs, known).collect()} == expected(rows, labels)
    assert audit_filters(docs.limit(0), known).count() == 0
    assert audit_filters(docs, known.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
