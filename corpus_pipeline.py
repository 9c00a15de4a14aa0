"""From raw documents to training tokens, in stages.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables, and returns a DataFrame.  ``run`` writes every stage's
result to the shared checkpoint folder, so that a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import decontamination, mixing, quality, simhash, token_files
from quotelake.llm.jobs import tokenizer_path
from quotelake.session import new_run_dir
from quotelake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, tables, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and thin out the sources to their target weights."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token files; returns each document's place, length and checksum in them."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_table(docs, path, tokenizer_path())
    return token_files.checksum_documents(spark, path)


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole documents table; the result of the last one."""
    folder = new_run_dir(spark, "pipeline")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
