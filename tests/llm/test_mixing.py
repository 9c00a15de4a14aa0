"""Mixing: targets against the iterative rule, and words taken against targets."""

import re
from collections import defaultdict

import pytest

from quotelake.llm import mixing
from quotelake.llm.jobs import source_mix
from quotelake.sources.tables import read_table


def water_fill(sizes):
    """Share out all words by weight, clamp, and share the excess again until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        target.update({s: 3 * sizes[s] for s in full} if full else {s: weight[s] * level for s in open_})
        open_ -= full or open_
    return target


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_meets_targets(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text").collect()
    size, sizes, source = {}, defaultdict(int), {}
    for d in docs:
        size[d.doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        source[d.doc_id] = d.source
        sizes[d.source] += size[d.doc_id]
    target, taken = water_fill(sizes), defaultdict(int)
    rows = source_mix(spark, tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[s])
        assert r.target == pytest.approx(target[s])
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2, s
    assert sorted(rows) == sorted(source_mix(spark, tables).collect())


def made_up(spark):
    rows = [(i, "word " * (i % 7), "a", "x") for i in range(40)] + [(1, "w w", "b", "y")] * 5 + [
        (None, None, None, None), (50, "", "", None), (51, "long " * 50_000, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_whole_rows_are_repeated(spark):
    docs = made_up(spark)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    got, all_rows = mixed.collect(), docs.collect()
    assert set(got) <= set(all_rows)
    assert all(got.count(r) <= 3 * all_rows.count(r) for r in set(got))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_small_and_empty_tables(spark):
    docs = made_up(spark)
    assert mixing.mix_report(docs).count() == docs.count()
    assert mixing.mix_report(docs.limit(0)).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix_report(docs.where("text = ''")).collect()} == {0}
