"""Fill-in-the-middle: cuts, forms and restored texts as a plain version gives them."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import fill_in_middle as fim
from quotelake.llm.jobs import middle_last_documents
from quotelake.sources.tables import read_table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    drawn = sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(drawn[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
    return doc_id, len(units), form, len(prefix), len(middle), sha(output), sha(text)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_plain_version(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    got = middle_last_documents(spark, tables).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(expected(*r)) for r in rows)


def test_odd_rows(spark):
    texts = [None, "", " ", "\t\n", "one", " one two ", "<S> is a mark", "é 😀 中 文 ", "a\n<b <S <", "word " * 300_000, "x" * 200_000]
    rows = [(i, t) for i in range(12) for t in texts] + [(None, "no id at all"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, n int")
    got = fim.rearrange(docs)
    digests = got.select("doc_id", "n", "form", "prefix_chars", "middle_chars", fim.F.sha2("output", 256),
                         fim.F.sha2(fim.restore(fim.F.col("output"), fim.F.col("form")), 256))
    assert sorted(map(repr, map(tuple, digests.collect()))) == sorted(repr(expected(*r)) for r in rows)
    assert fim.rearrange(docs.limit(0)).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300_000), st.integers(1, 9_000)), max_size=8), st.data())
def test_boundary_set_selects_like_a_sorted_list(runs, data):
    offsets = sorted({start + i * step for start, n in runs for step in (1, 3) for i in range(n)})
    held = fim.BoundarySet(np.array(offsets, np.int64))
    assert len(held) == len(offsets)
    for k in data.draw(st.lists(st.integers(0, max(len(offsets) - 1, 0)), max_size=20)) if offsets else []:
        assert held.select(k) == offsets[k]


def test_containers_take_the_smallest_form():
    forms = [fim.BoundarySet(np.array(o, np.int64))._containers for o in (range(60_000), [1, 9, 70], range(0, 60_000, 2))]
    assert [type(c[0]) for c in forms] == [fim.OffsetRuns, fim.OffsetArray, fim.OffsetBitmap]
