"""Lines shared by many sites, against exact counts."""

from collections import defaultdict

from quotelake.llm import boilerplate
from quotelake.llm.jobs import shared_line_removal
from quotelake.sources.tables import read_table


def expected(rows, min_sites):
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site is not None:
                sites[line.strip()].add(site)
    out = []
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if len(sites[x.strip()]) < min_sites]
        out.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_job_matches_exact_counts(spark, data_root):
    for folder in ("odd", "sf0.01"):
        tables = f"{data_root}/{folder}"
        rows = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text", "source").collect()]
        want = expected(rows, boilerplate.MIN_SITES)
        assert sum(r[3] for r in want) > 0
        assert sorted(map(tuple, shared_line_removal(spark, tables).collect()), key=str) == want


def test_many_sites_near_the_threshold_and_odd_rows(spark):
    rows = [(i, f"menu\nown line {i}\n  exactly\n{'below' if i else 'x'}", f"site{i}") for i in range(500)]
    rows += [(600, None, "s"), (601, "", None), (602, "menu\n\n menu ", None), (602, "menu\n\n menu ", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, line int")
    got = boilerplate.remove_shared_lines(docs, min_sites=500)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, 500)
    assert boilerplate.remove_shared_lines(docs.limit(0)).count() == 0


def test_a_text_of_very_many_shared_lines(spark):
    text = "\n".join(f"line {i}" for i in range(200_000))
    docs = spark.createDataFrame([(1, text, "a"), (2, text + "\nown", "b")], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_removed) for r in boilerplate.remove_shared_lines(docs, min_sites=2).collect()}
    assert got == {1: ("", 200_000), 2: ("own", 200_000)}
