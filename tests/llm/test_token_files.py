"""Token files: exact round trips, and ids as the tokenizer gives them for whole texts."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import token_files
from quotelake.llm.jobs import tokenized_documents, tokenizer_path
from quotelake.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def expected(tokenizer, rows):
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_tokenizer(spark, data_root, tokenizer, folder):
    tables = f"{data_root}/{folder}"
    rows = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in tokenized_documents(spark, tables).collect()), key=lambda r: r[1])
    assert got == expected(tokenizer, rows)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=200), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, plane_bits):
    planes = token_files.pack_block(np.array(ids), plane_bits)
    assert len(planes) == 32 // plane_bits
    assert token_files.unpack_block(planes, len(ids), plane_bits).tolist() == ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=8), st.sampled_from(
    [" ", "\n", "\t", "\r", "\x1c", " ", "́", "İ", "Σ", "'s", "don't", "<|endoftext|>", "12", "é"])), max_size=12))
def test_pieces_give_the_ids_of_the_whole_text(tokenizer, parts):
    text = "".join(parts)
    ids = np.frombuffer(next(token_files.WordEncoder(tokenizer_path()).encode([text])), "<u4")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["<|ENDOFTEXT|>", "a <|EndOfText|>, B", "<|endoftext|>", "Don't STOP-me, Now.",
                                  "TARİHİ.", "İ, İ. aİ%% İa", "word%%% \x1c%. a\x1fb"])
def test_special_tokens_keep_their_case(tokenizer, text):
    ids = np.frombuffer(next(token_files.WordEncoder(tokenizer_path()).encode([text])), "<u4")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_odd_rows_over_several_records(spark, scratch, tokenizer, monkeypatch, plane_bits):
    rows = [(5, "b"), (5, "a"), (5, "a"), (None, "no id"), (2, None), (3, ""), (9, "many words " * 200_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, shard string")
    path = f"{scratch}/tokens"
    token_files.write_token_table(docs, path, tokenizer_path(), plane_bits=plane_bits)
    got = sorted((tuple(r) for r in token_files.checksum_documents(spark, path).collect()), key=lambda r: r[1])
    assert got == expected(tokenizer, rows)
    token_files.write_token_table(docs.limit(0), f"{scratch}/none", tokenizer_path())
    assert token_files.checksum_documents(spark, f"{scratch}/none").count() == 0
