"""Quality and toxicity: accuracy on documents whose labels were never learned."""

import zlib

import pytest

from quotelake.llm import quality, toxicity
from quotelake.llm.jobs import quality_scores, toxicity_scores
from quotelake.sources.tables import read_table


# About a tenth of the toxic labels in this copy of the tables are on texts that hold nothing toxic.
@pytest.mark.parametrize("job, label, parts, held_out, least", [
    (quality_scores, "quality", 4, 2, (0.95, 0.95)), (toxicity_scores, "toxic", 5, 0, (0.95, 0.8))])
def test_held_out_accuracy(spark, data_root, job, label, parts, held_out, least):
    tables = f"{data_root}/sf0.1"
    truth = {r.doc_id: r[label] for r in read_table(spark, tables, "labels").collect()}
    rows = job(spark, tables).collect()
    assert len(rows) == read_table(spark, tables, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held_out) for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    for value in (0, 1):
        own = [r.predicted == value for r in judged if truth[r.doc_id] == value]
        assert sum(own) / len(own) > least[value], (value, len(own))


@pytest.mark.parametrize("report", [quality.quality_report, toxicity.toxicity_report])
def test_odd_rows(spark, data_root, report):
    tables = f"{data_root}/odd"
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    more = spark.createDataFrame([(None, None), (-1, ""), (-2, " "), (-3, "Hello there " * 100_000), (-1, "")],
                                 "doc_id long, text string")
    every = docs.select("doc_id", "text").union(more).selectExpr("*", "'x' as score", "1 as label", "2 as content")
    rows = report(every, labels).collect()
    assert len(rows) == every.count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert report(every.limit(0), labels).count() == 0
    assert report(more, labels.limit(0)).count() == 5


def test_rejected_documents_go(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    good = {r.doc_id for r in quality_scores(spark, tables).collect() if r.predicted}
    assert {r.doc_id for r in kept.collect()} == good
    assert 0 < len(good) < docs.count()


@pytest.mark.parametrize("usable", ["false", "quality = 0", "crc32(cast(doc_id as string)) % 4 = 2"])
def test_without_usable_labels_all_documents_stay(spark, data_root, usable):
    tables = f"{data_root}/sf0.001"
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    assert quality.keep_good(docs, labels.where(usable)).count() == docs.count()
    unknown = labels.selectExpr("doc_id", "cast(null as int) as quality")
    assert quality.keep_good(docs, unknown).count() == docs.count()


def test_rare_terms_enter_the_lexicon(spark):
    # Made-up texts: "grobnik" stands for an insult that few of the toxic texts use.
    texts = [(f"toxic{i} people " + "grobnik" * (i < 20), 1) for i in range(700)]
    texts += [(f"plain{i} people", 0) for i in range(3000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(texts, "content string, label int"))
    assert "grobnik" in lexicon
    assert "people" not in lexicon
