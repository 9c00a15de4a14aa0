"""The operators on the corpus tables: each job takes the session and the tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import boilerplate, chat, decontamination, fill_in_middle, filter_audit, mixing, packing, quality
from quotelake.llm import secret_scan, simhash, token_files, toxicity, vectors
from quotelake.session import new_run_dir
from quotelake.sources.tables import read_table


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and a digest of the items found."""
    found = decontamination.contamination_report(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, text under the loss and length of each."""
    rendered = chat.render(chat.fold_events(chat.events_of_turns(conversations)))
    read = rendered.select(F.col("conversation").alias("conv_id"), "segments",
                           chat.formatted(F.col("segments")).alias("formatted")).select(
        "conv_id", chat.parse(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("segments")).alias("learned"), F.length("formatted").alias("length"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       sha256(F.array_join(said, "")).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), sha256(F.col("learned")).alias("loss_sha256"),
                       F.col("length").cast("long").alias("formatted_chars"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixing.mix_report(read_table(spark, tables, "documents"))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, by group."""
    return vectors.link_vectors(read_table(spark, tables, "embeddings"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files; then each one's place, length and checksum as read back."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_table(read_table(spark, tables, "documents"), path, tokenizer_path())
    return token_files.checksum_documents(spark, path)


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return boilerplate.remove_shared_lines(read_table(spark, tables, "documents"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of those, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("entropy"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        sha256(secret_scan.span_list(base)).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is good, learned from the labels."""
    return quality.quality_report(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is toxic, learned from the labels."""
    return toxicity.toxicity_report(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in groups of near-duplicates by SimHash."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def middle_last_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents rearranged for fill-in-the-middle: cuts, and digests of the output and of the text rebuilt from it."""
    moved = fill_in_middle.rearrange(read_table(spark, tables, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        sha256(F.col("output")).alias("output_sha256"), sha256(restored).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each quality filter removes of each source, at every step of every order."""
    return filter_audit.audit_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as packed training sequences; then where each piece went, as read back."""
    path = new_run_dir(spark, "sequences")
    packing.write_sequences(read_table(spark, tables, "documents"), path, tokenizer_path())
    return packing.read_pieces(spark, path).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
