"""Best-fit packing: whole documents side by side in training sequences of a fixed length.

Each task reads its documents once and places them as they come.  It holds a
fixed number of open sequences, found by their free space through a bitset: a
piece goes where it leaves the least space, and when too many are open, the
fullest closes.  Sequences that are still open at the end of a task, with space
left, are packed again together with those of the other tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import whole
from quotelake.llm.token_files import END_ID, encoder_of

SEQUENCE_TOKENS = 4096
# Open sequences of a task: 16 MB at most, at the length above.
OPEN_SEQUENCES = 1024
# Documents that are placed together, the largest piece first.
DOCUMENTS_AT_ONCE = 1000
# An open sequence with less free space than one part in so many is not packed again.
FULL_ENOUGH = 100
# Tokens that one task packs again.
REPACKED_TOKENS = 64_000_000
ID_BYTES = 4

SEQUENCES = ("sequence_id long, n_tokens int, open boolean, ids binary, "
             "pieces array<struct<doc_id long, piece int, start long, length int, offset int>>")
# Sequences of the second pass are numbered from here, so that none shares its number with the first.
SECOND_PASS = 1 << 60


class Piece(NamedTuple):
    """A part of a document: its number in it, the ids before it and its own."""

    doc_id: int | None
    piece: int
    start: int
    ids: bytes


def cut(doc_id: int | None, ids: bytes, length: int) -> Iterator[Piece]:
    """A document's ids in pieces of ``length``; only the last may be shorter."""
    for piece, at in enumerate(range(0, len(ids), length * ID_BYTES)):
        yield Piece(doc_id, piece, at // ID_BYTES, ids[at:at + length * ID_BYTES])


class OpenSequences:
    """At most ``most`` partly filled sequences of ``length`` tokens."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.count = length, most, 0
        self._spaces = 0  # bit n is set while a sequence has n tokens free
        self._by_space: dict[int, list[list[Piece]]] = defaultdict(list)

    def _take(self, space: int) -> list[Piece]:
        held = self._by_space[space]
        sequence = held.pop()
        if not held:
            self._spaces &= ~(1 << space)
        return sequence

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece where it fits best; returns the sequence that this closes, if any."""
        size = len(piece.ids) // ID_BYTES
        fitting = self._spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, []
            self.count += 1
        sequence.append(piece)
        if space == size:
            self.count -= 1
            return sequence
        self._by_space[space - size].append(sequence)
        self._spaces |= 1 << (space - size)
        if self.count > self.most:
            self.count -= 1
            return self._take((self._spaces & -self._spaces).bit_length() - 1)
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """The sequences still open."""
        for held in self._by_space.values():
            yield from held


def _places(sequence: list[Piece]) -> list[dict]:
    """The pieces of a sequence and where each begins in it."""
    places, offset = [], 0
    for p in sequence:
        size = len(p.ids) // ID_BYTES
        places.append({"doc_id": p.doc_id, "piece": p.piece, "start": p.start, "length": size, "offset": offset})
        offset += size
    return places


def _packed(batches: Iterator[list[Piece]], length: int, most: int, first_number: int = 0) -> Iterator[pd.DataFrame]:
    """Rows of ``SEQUENCES`` from the pieces of a task, given in batches."""
    held, number = OpenSequences(length, most), first_number + (TaskContext.get().partitionId() << 32)

    def rows(closed: list[list[Piece]], unfinished: bool) -> pd.DataFrame:
        nonlocal number
        ids = [b"".join(p.ids for p in sequence) for sequence in closed]
        sizes = [len(i) // ID_BYTES for i in ids]
        numbers = range(number, number + len(closed))
        number += len(closed)
        return pd.DataFrame({
            "sequence_id": numbers, "n_tokens": sizes, "ids": ids, "pieces": list(map(_places, closed)),
            "open": [unfinished and (length - n) * FULL_ENOUGH >= length for n in sizes]})

    for pieces in batches:
        pieces.sort(key=lambda p: len(p.ids), reverse=True)
        if closed := [full for full in map(held.place, pieces) if full]:
            yield rows(closed, False)
    if closed := list(held.rest()):
        yield rows(closed, True)


def write_sequences(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                    length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                    open_sequences: int = OPEN_SEQUENCES) -> None:
    """Encode every text and write the ids below ``path``, packed into sequences of at most ``length``.

    Every document ends with ``end_id``; one longer than a sequence is cut,
    others stay whole.  A null text is empty, so it holds the end id alone.
    Repeated rows and null ids are documents like any other, and no other
    column is read.  Text and ids are never shuffled, but for the few sequences
    that the tasks leave open.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pieces() -> Iterator[list[Piece]]:
            encoder = encoder_of(tokenizer)
            for batch in batches:
                for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                    some = batch.iloc[at:at + DOCUMENTS_AT_ONCE]
                    yield [p for key, ids in zip(some["id"], encoder.encode(some["text"].tolist()))
                           for p in cut(None if pd.isna(key) else int(key), ids + end, length)]

        return _packed(pieces(), length, open_sequences)

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _packed(([Piece(None if pd.isna(r.doc_id) else int(r.doc_id), r.piece, r.start, bytes(r.ids))
                         for r in batch.itertuples()] for batch in batches), length, open_sequences, SECOND_PASS)

    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), whole(text).alias("text"))
    texts.mapInPandas(first, SEQUENCES).write.parquet(f"{path}/first")
    unfilled = spark.read.schema(SEQUENCES).parquet(f"{path}/first").where("open")
    tasks = (unfilled.agg(F.sum("n_tokens")).first()[0] or 0) // REPACKED_TOKENS + 1
    (_pieces(unfilled).repartition(tasks, "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
     .select("doc_id", "piece", "start", "ids").mapInPandas(again, SEQUENCES).write.parquet(f"{path}/again"))


def _pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of the sequences, with its own ``ids``."""
    return sequences.select("sequence_id", F.col("ids").alias("all_ids"), F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "sequence_id", "offset",
        F.expr(f"substring(all_ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})").alias("ids"))


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``n_tokens``, ``ids`` (32-bit, little-endian) and ``pieces``."""
    first, again = (spark.read.schema(SEQUENCES).parquet(f"{path}/{part}") for part in ("first", "again"))
    return first.where("NOT open").union(again).drop("open")


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Where each document went: ``doc_id``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and ``ids``."""
    return _pieces(read_sequences(spark, path))
