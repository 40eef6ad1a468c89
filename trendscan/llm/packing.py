"""Packs tokenized documents into training sequences of equal length and cost.

A transformer spends time on a document in proportion to its length plus the
square of its length, so sequences with equal token counts can still differ in
cost. Documents are taken in descending length and each goes to the cheapest
sequence that still has room for it; what fits nowhere is cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table, tokenizer_file
from trendscan.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Attention cost of a document: its length plus this share of its length squared.
QUADRATIC_COST = 1 / 4096
#: Tokens packed together: enough for hundreds of sequences, few enough for a task's memory.
GROUP_TOKENS = 1_000_000
_TEXTS_AT_ONCE = 256

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Document(NamedTuple):
    """A document, or the part of one that is still to be packed."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def place(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> tuple[list[Piece], list[tuple[int, int, int]], int]:
    """Fills sequences of exactly ``capacity`` tokens with documents of the
    given lengths. Returns the placed pieces, what is left over as (document,
    start, length), which is less than one sequence, and how many sequences
    there are.

    Ties go to the earlier document and the earlier sequence."""
    pieces: list[Piece] = []
    waiting: list[tuple[int, int, int]] = []
    filled = 0
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append(Piece(document, start, capacity, filled, 0))
            filled += 1
        if length > whole:
            waiting.append((whole - length, document, whole))
    count = -sum(n for n, _, _ in waiting) // capacity
    used = np.zeros(count, np.int64)
    cost = np.zeros(count)
    heapq.heapify(waiting)
    left = []
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        fits = used + length <= capacity
        if fits.any():
            sequence, taken = int(np.argmin(np.where(fits, cost, np.inf))), length
        elif count and (room := capacity - int(used.min())):
            sequence, taken = int(np.argmin(used)), room
            heapq.heappush(waiting, (taken - length, document, start + taken))
        else:
            left.append((document, start, length))
            continue
        pieces.append(Piece(document, start, taken, filled + sequence, int(used[sequence])))
        used[sequence] += taken
        cost[sequence] += taken + QUADRATIC_COST * taken * taken
    return pieces, left, filled + count


def place_rest(rest: list[tuple[int, int, int]]) -> tuple[list[Piece], int]:
    """Puts what fills no whole sequence into sequences whose lengths are
    powers of two, largest first, which need no padding."""
    total = sum(length for _, _, length in rest)
    sizes = [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]
    pieces, sequence, offset = [], 0, 0
    for document, start, length in rest:
        while length:
            taken = min(length, sizes[sequence] - offset)
            pieces.append(Piece(document, start, taken, sequence, offset))
            start, length, offset = start + taken, length - taken, offset + taken
            if offset == sizes[sequence]:
                sequence, offset = sequence + 1, 0
    return pieces, len(sizes)


def _rows(documents: list[Document], pieces: list[Piece], first_sequence: int) -> pa.RecordBatch:
    of = [documents[p.document] for p in pieces]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([d.doc_id for d in of], pa.int64()),
            "start": pa.array([d.start + p.start for d, p in zip(of, pieces)], pa.int64()),
            "ids": pa.array([d.ids[4 * p.start : 4 * (p.start + p.length)] for d, p in zip(of, pieces)], pa.binary()),
            "doc_tokens": pa.array([d.doc_tokens for d in of], pa.int64()),
            "sequence_id": pa.array([first_sequence + p.sequence for p in pieces], pa.int64()),
            "offset": pa.array([p.offset for p in pieces], pa.int64()),
        }
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenizes whole documents, ends each with ``end_id`` and packs them.

    One row per piece (:data:`PIECES`): ``start`` counts the document's ids
    before it, ``ids`` holds little-endian unsigned 32-bit ids, and ``offset``
    is its place in the sequence, gapless from 0. Every id is in one piece.
    Each task packs its own rows, about :data:`GROUP_TOKENS` at a time, so
    nothing is shuffled; only a task's last ids fill sequences shorter than
    ``max_tokens``, with power-of-two lengths.

    A null or empty text is a document of the end id alone. Null and repeated
    ids are packed like others; other columns are ignored; no rows give none."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        documents: list[Document] = []
        size = 0

        def full() -> tuple[pa.RecordBatch, list[Document], int]:
            pieces, rest, count = place([len(d.ids) // 4 for d in documents], max_tokens)
            left = [
                Document(d.doc_id, d.start + start, d.ids[4 * start : 4 * (start + length)], d.doc_tokens)
                for i, start, length in rest
                for d in [documents[i]]
            ]
            return _rows(documents, pieces, sequence), left, count

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                keys, texts = (column.to_pylist() for column in batch.slice(at, _TEXTS_AT_ONCE).columns)
                for key, ids in zip(keys, encode(texts)):
                    documents.append(Document(key, 0, ids + end, len(ids) // 4 + 1))
                    size += documents[-1].doc_tokens
                if size >= GROUP_TOKENS:
                    rows, documents, count = full()
                    yield rows
                    sequence += count
                    size = sum(len(d.ids) // 4 for d in documents)
        if documents:
            rows, documents, count = full()
            yield rows
            pieces, _ = place_rest([(i, 0, len(d.ids) // 4) for i, d in enumerate(documents)])
            yield _rows(documents, pieces, sequence + count)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids went, with a checksum of every piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
