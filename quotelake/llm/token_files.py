"""Token files: documents as token ids, stored in compressed byte or bit planes.

A token table is written by Spark as Parquet.  Each row is a record of whole
documents in order: their ids are cut into blocks of a fixed size, each block
is transposed into planes (all lowest bytes, then all second bytes, ... or the
same with bits), and each plane is compressed with zstandard, which finds the
high planes nearly empty.  ``shard``, ``record``, ``offset`` and ``n_ids`` index
the records, so that a reader finds any token without unpacking the others.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 1
BLOCK_IDS = 16_384
RECORD_IDS = 16 * BLOCK_IDS
# Ids of words met before, a worker's memory for them: about 200 bytes each.
CACHED_WORDS = 600_000
TEXTS_AT_ONCE = 200

RECORDS = ("shard int, record long, offset long, n_ids long, doc_ids array<long>, "
           "doc_lengths array<long>, plane_bits int, blocks array<struct<n_ids int, planes array<binary>>>")


def pack_block(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The compressed planes of one block of 32-bit ids, lowest first; ``plane_bits`` is 8 or 1."""
    units = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        units = np.unpackbits(units, axis=1, bitorder="little")
        planes = np.packbits(units.T, axis=1, bitorder="little")
    else:
        planes = np.ascontiguousarray(units.T)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    """The ids that :func:`pack_block` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    units = np.stack([np.frombuffer(unpack(bytes(plane)), np.uint8) for plane in planes])
    if plane_bits == 1:
        bits = np.unpackbits(units, axis=1, bitorder="little")[:, :n_ids]
        units = np.packbits(bits, axis=0, bitorder="little").T
        return np.ascontiguousarray(units).view("<u4").ravel()
    return np.ascontiguousarray(units.T).view("<u4").ravel()


class _Units(dict):
    """What the tokenizer's merges see in place of each character, for ``str.translate``."""

    def __init__(self, tokenizer):
        super().__init__()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(unit for unit, _ in self._split(chr(code)))
        return self[code]


def pieces_of(text: str) -> list[str]:
    """A text cut at white space."""
    # str.split() also cuts at these four separators, which tokenizers take for signs.
    if any(sign in text for sign in "\x1c\x1d\x1e\x1f"):
        return text.replace("\n", " ").replace("\t", " ").split(" ")
    return text.split()


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    Made for tokenizers that split at white space and between letters and
    punctuation before they merge anything.  A text's ids are then those of its
    pieces, and a piece met before needs no second run of the merges.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        from tokenizers import Tokenizer

        self._tokenizer, self._known = Tokenizer.from_file(path), {"": b""}
        self._merge, self._units = self._tokenizer.model.tokenize, _Units(self._tokenizer)
        self._merges_words = all(self._merged(w.lower()) == self._ids(w) for w in ("Tokens", "É", "ñandú", "Straße"))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [pieces_of(text) for text in texts[at:at + TEXTS_AT_ONCE]]
            self._learn(set().union(*split).difference(self._known))
            for pieces in split:
                yield b"".join(map(self._known.__getitem__, pieces))
            if len(self._known) > CACHED_WORDS:  # the first to come are the most frequent
                self._known = dict(islice(self._known.items(), CACHED_WORDS // 2))

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, word: str) -> bytes:
        """The ids of one word of lower-case letters, which needs no normalising or splitting."""
        return array("I", [token.id for token in self._merge(word.translate(self._units))]).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of each piece.

        A word of Latin letters goes straight through the merges, and the signs
        after it are a unit of their own.  Everything else, also letters that
        grow in lower case, is left to the whole tokenizer.
        """
        known = self._known
        for piece in pieces:
            stem = piece.rstrip(string.punctuation)
            word = stem.lower()
            if not (self._merges_words and word.isalpha() and max(word) < "\u0250"):
                known[piece] = self._ids(piece)
                continue
            if word not in known:
                known[word] = self._merged(word)
            signs = piece[len(stem):]
            if signs not in known:
                known[signs] = self._ids(signs)
            known[piece] = known[word] + known[signs]


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """The worker's encoder, kept between tasks with the words it has learned."""
    return WordEncoder(path)


def write_token_table(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = END_ID, plane_bits: int = 8) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is a tokenizer file that every executor can open.  A null
    text is empty and still gets its end id; rows of equal id are ordered by
    text; a null id comes first.  A shard is one range of ids, written by one task.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(tokenizer)
        shard, record, offset = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        ids, lengths, held, size = [], [], [], 0

        def row() -> pd.DataFrame:
            flat = np.frombuffer(b"".join(held), "<u4")
            blocks = [{"n_ids": len(block), "planes": pack_block(block, plane_bits)}
                      for block in (flat[i:i + BLOCK_IDS] for i in range(0, len(flat), BLOCK_IDS))]
            return pd.DataFrame({"shard": [shard], "record": [record], "offset": [offset],
                                 "n_ids": [len(flat)], "doc_ids": [list(ids)],
                                 "doc_lengths": [list(lengths)], "plane_bits": [plane_bits],
                                 "blocks": [blocks]})

        for batch in batches:
            for key, encoded in zip(batch["id"], encoder.encode(batch["text"].tolist())):
                ids.append(None if pd.isna(key) else int(key))
                lengths.append(len(encoded) // 4 + 1)
                held += (encoded, end)
                size += lengths[-1]
                if size >= RECORD_IDS:
                    yield row()
                    record, offset = record + 1, offset + size
                    ids, lengths, held, size = [], [], [], 0
        if ids:
            yield row()

    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInPandas(records, RECORDS)
     .write.option("compression", "uncompressed").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit, little-endian).

    ``start`` counts the ids of all documents before it.
    """
    table = spark.read.schema(RECORDS).parquet(path)

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                flat = np.concatenate([unpack_block(b["planes"], b["n_ids"], r.plane_bits)
                                       for b in r.blocks]).tobytes()
                ends = np.cumsum(r.doc_lengths)
                starts = ends - r.doc_lengths
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in r.doc_ids], "Int64"),
                    "shard": r.shard, "start": r.offset + starts, "n_tokens": r.doc_lengths,
                    "ids": [flat[4 * a:4 * b] for a, b in zip(starts, ends)]})

    # One row per shard, and a shard per write task: small at any size of the corpus.
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    docs = table.select("shard", "offset", "doc_ids", "doc_lengths", "plane_bits", "blocks").mapInPandas(
        unpacked, "doc_id long, shard int, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def checksum_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (unsigned, over the 32-bit ids) of a token table."""
    return read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
