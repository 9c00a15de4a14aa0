"""The pipeline's stages, one after the other."""

import corpus_pipeline
from quotelake.sources.tables import read_table


def test_stages_keep_the_columns_and_take_effect(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    docs = first = read_table(spark, tables, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == first.columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert counts[4] == counts[5]
    ends = [(r.start, r.start + r.n_tokens) for r in docs.orderBy("start").collect()]
    assert [a for a, _ in ends[1:]] == [b for _, b in ends[:-1]]


def test_run_gives_the_last_stage(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
