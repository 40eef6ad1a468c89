"""Writes documents as files of token ids and reads them back.

Ids are replaced by their rank in the whole corpus, most frequent first, so
most need one byte. The lengths are kept apart from the ranks' bytes, four in a
control byte, and a table turns control bytes into lengths when reading, so
numpy decodes a document without looping over its ids.

A file holds ``TOKR``, the number of ranks and their ids, then the documents in
ascending doc_id order: doc_id, number of ids, number of bytes, control bytes,
bytes. All numbers are little-endian; a missing doc_id is the smallest long.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.shared_files import create, locate
from trendscan.llm.tables import read_table, tokenizer_file
from trendscan.llm.tokens import encoder
from trendscan.session import new_folder

END_ID = 2
_MAGIC = b"TOKR"
_DOCUMENT = "<qII"
_NO_ID = -(2**63)
_ROWS_AT_ONCE = 256
#: The four lengths, from one byte to four, that each control byte stands for.
LENGTHS = np.array([[1 + (control >> 2 * i & 3) for i in range(4)] for control in range(256)], np.uint8)


def encode_documents(ranks: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The control bytes and then the bytes of each document's ranks. The ranks
    of all documents lie one after another; ``counts`` has each one's number."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes()
    controls = -(-counts // 4)
    control_ends, ends = np.cumsum(controls), np.cumsum(counts)
    codes = np.zeros(4 * int(controls.sum()), np.uint8)
    codes[np.arange(len(ranks)) + np.repeat(4 * (control_ends - controls) - (ends - counts), counts)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    sizes = np.append(0, np.cumsum(lengths, dtype=np.int64))[np.append(0, ends)]
    return [control[c - n : c] + data[a:b] for c, n, a, b in zip(control_ends.tolist(), controls.tolist(), sizes[:-1].tolist(), sizes[1:].tolist())]


def encode(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the bytes of unsigned 32-bit numbers."""
    code = encode_documents(ranks, np.array([len(ranks)]))[0]
    return code[: -(-len(ranks) // 4)], code[-(-len(ranks) // 4) :]


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    numbers = np.zeros((count, 4), np.uint8)
    numbers[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").ravel()


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of each document, and in one more row for each task how often
    every id came there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end, counts = encoder(tokenizer), end_id.to_bytes(4, "little"), np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                ids = [ids + end for ids in own.encode(part.column(1).to_pylist())]
                here = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                here[: len(counts)] += counts
                counts = here
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], ["doc_id", "ids", "counts"])
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()])], ["doc_id", "ids", "counts"])

    return docs.mapInArrow(run, "doc_id long, ids binary, counts binary")


def frequency_ranks(tokens: DataFrame) -> np.ndarray:
    """All ids that occur, most frequent first; ties by id. Each task has counted
    its own, and only one sum for each id reaches the driver."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                counts = np.frombuffer(counts.as_buffer(), np.int64)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    rows = tokens.where("counts IS NOT NULL").select("counts").mapInArrow(spread, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return np.array([r.id for r in sorted(rows, key=lambda r: (-r.n, r.id))], "<u4")


def _in_order(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` sorted by doc_id over all partitions, rows without one first. The
    bounds of the partitions come from ``ids`` alone, so ``rows``, which are
    costly to make, are made once."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 20 * parts)).first()[0] if parts > 1 else None
    part = F.lit(0)
    if bounds:
        bounds = F.array(*(F.lit(b).cast("long") for b in sorted(set(bounds))))
        part = F.size(F.filter(bounds, lambda b: b < F.coalesce("doc_id", F.lit(_NO_ID))))
    return rows.repartitionById(parts, part.cast("int")).sortWithinPartitions("doc_id")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenizes whole documents, ends each with ``end_id``, and writes them
    into files in ascending id order, rows without an id first.

    Returns the files: path, part (their order) and n_tokens. A null text is an
    empty one; repeated rows are written as often as they come."""
    _tokenize(docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")), tokenizer, end_id).write.option("compression", "zstd").parquet(f"{folder}/ids")
    tokens = docs.sparkSession.read.parquet(f"{folder}/ids")
    by_rank = frequency_ranks(tokens)
    tokens = tokens.where("ids IS NOT NULL").select("doc_id", "ids")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    ranks[by_rank] = np.arange(len(by_rank))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                ids = part.column(1).to_pylist()
                counts = np.array([len(i) // 4 for i in ids], np.int64)
                codes = encode_documents(ranks[np.frombuffer(b"".join(ids), "<u4")], counts)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), pa.array(codes, pa.binary())], ["doc_id", "n_tokens", "code"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        path, system, local = create(folder, f"tokens-{part:05d}.bin")
        with system.open_output_stream(local) as out:
            out.write(_MAGIC + len(by_rank).to_bytes(4, "little") + by_rank.tobytes())
            for batch in batches:
                for key, count, code in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(struct.pack(_DOCUMENT, _NO_ID if key is None else key, count, len(code) - -(-count // 4)) + code)
                    total += count
        yield pa.RecordBatch.from_pydict({"path": [path], "part": [part], "n_tokens": [total]})

    short = tokens.mapInArrow(shorten, "doc_id long, n_tokens long, code binary")
    _in_order(short, docs.select(F.col(doc_id).cast("long").alias("doc_id"))).mapInArrow(write, "path string, part long, n_tokens long").write.parquet(f"{folder}/written")
    return docs.sparkSession.read.parquet(f"{folder}/written")


def _documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    system, local = locate(path)
    with system.open_input_stream(local, buffer_size=1 << 20) as file:
        if file.read(4) != _MAGIC:
            raise ValueError(f"{path} isn't a token file")
        by_rank = np.frombuffer(file.read(4 * int.from_bytes(file.read(4), "little")), "<u4")
        while head := file.read(struct.calcsize(_DOCUMENT)):
            key, count, size = struct.unpack(_DOCUMENT, head)
            control = file.read(-(-count // 4))
            yield None if key == _NO_ID else key, by_rank[decode(control, file.read(size), count)]


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the files: doc_id, start (the ids of all documents
    before it) and ids as little-endian unsigned 32-bit numbers. One task reads
    each file; the driver sees one row for each."""
    listed, start = [], 0
    for file in files.orderBy("part").collect():
        listed.append((file.path, start))
        start += file.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path, at in zip(*(c.to_pylist() for c in batch.columns)):
                    for key, ids in _documents(path):
                        yield key, at, ids.tobytes()
                        at += len(ids)

        yield from _batches(rows(), ["doc_id", "start", "ids"], [pa.int64(), pa.int64(), pa.binary()])

    paths = files.sparkSession.createDataFrame(listed, "path string, start long")
    return paths.repartition(max(1, len(listed))).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files in the shared work folder and lists
    what they hold, with a checksum of each document's ids."""
    files = write_token_files(read_table(spark, folder, "documents"), new_folder(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
