"""Packed sequences: every id once, nothing over the limit, and few sequences."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm import packing
from quotelake.llm.jobs import packed_documents, tokenizer_path
from quotelake.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def expected(tokenizer, rows, length):
    """``(doc_id, piece, start, length, crc32)`` of every piece."""
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), length)):
            part = ids[at:at + length]
            yield doc_id, piece, at, len(part), zlib.crc32(part.tobytes())


def check(pieces, want, length, spare):
    """``spare`` is the share of sequences allowed beyond the fewest possible, and one more."""
    assert sorted(map(repr, (p[:5] for p in pieces))) == sorted(map(repr, want))
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p[5]].append((p[6], p[3]))
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    fewest = math.ceil(sum(p[3] for p in pieces) / length)
    assert len(sequences) <= fewest * (1 + spare) + 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_packs_every_token(spark, data_root, tokenizer, folder):
    tables = f"{data_root}/{folder}"
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    got = [tuple(r) for r in packed_documents(spark, tables).collect()]
    check(got, expected(tokenizer, rows, 4096), 4096, 0.01)


@pytest.mark.parametrize("open_sequences", [1, 50])
def test_odd_rows_in_many_small_tasks(spark, scratch, tokenizer, open_sequences):
    rows = [(1, None), (1, None), (None, "no id"), (2, ""), (3, "many words " * 5_000)] + [
        (i, "some words " * (i % 23)) for i in range(4, 400)] + [(i, "") for i in range(400, 700)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id int, text string, piece int, length int").repartition(20)
    packing.write_sequences(docs, f"{scratch}/all", tokenizer_path(), length=64, open_sequences=open_sequences)
    pieces = packing.read_pieces(spark, f"{scratch}/all").selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids)", "sequence_id", "offset")
    check([tuple(r) for r in pieces.collect()], expected(tokenizer, rows, 64), 64, 0.25 if open_sequences == 1 else 0.02)
    sequences = packing.read_sequences(spark, f"{scratch}/all")
    assert sequences.where("length(ids) <> 4 * n_tokens OR n_tokens > 64").count() == 0
    packing.write_sequences(docs.limit(0), f"{scratch}/none", tokenizer_path())
    assert packing.read_pieces(spark, f"{scratch}/none").count() == 0


def test_fullest_sequence_closes_first():
    held = packing.OpenSequences(10, 2)
    piece = lambda name, size: packing.Piece(name, 0, 0, bytes(4 * size))
    assert held.place(piece("a", 7)) is None and held.place(piece("b", 9)) is None
    assert [p.doc_id for p in held.place(piece("c", 8))] == ["b"]
    assert [p.doc_id for p in held.place(piece("d", 2))] == ["c", "d"]  # the least space that holds it
