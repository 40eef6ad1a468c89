"""Exact search for the vectors with the greatest inner products, through an
index ordered by impact.

A block of vectors is stored as postings: for each component and sign, the
vectors whose value lies on the same quantised level. A search adds up scores
level by level, greatest impact first, for many queries at once. What the
levels so far leave out of a vector has a known length, and no query can gain
more from it than the product of both lengths. So the search can stop as soon
as that proves which few vectors may be among the best, and only these are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table
from trendscan.session import materialize

#: Vectors in a block at most; their numbers in the block fit 16 bits.
BLOCK = 1 << 15
QUERIES_AT_ONCE = 128
LEVELS = 32
#: Levels after which the search looks whether it can stop, and the share of
#: vectors that may be left to score exactly then.
LOOKS = (12, 8, 5, 3, 2)
FEW = 1 / 50
_INDEX = "ids binary, vectors binary, size long, width double, postings binary, bounds binary, rests binary"


def _matrix(column: pa.ListArray, size: int = 0) -> np.ndarray:
    """Integer vectors as rows; shorter ones end with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    size = max(size, int(lengths.max(initial=0)))
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``, but for the last."""
    held, count = [], 0
    for batch in batches:
        while count + batch.num_rows >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, rows - count)]).combine_chunks().to_batches()[0]
            batch, held, count = batch.slice(rows - count), [], 0
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batches(batches, BLOCK):
        vectors = _matrix(batch.column(1))
        size = vectors.shape[1]
        width = max(1.0, float(np.abs(vectors.astype(float)).max(initial=0)) / LEVELS)
        levels = np.minimum(np.rint(np.abs(vectors) / width), LEVELS).astype(np.int32)
        # one segment for each level, component and sign, the highest level first
        segment = ((LEVELS - levels) * size + np.arange(size)) * 2 + (vectors < 0)
        order = np.argsort(segment, axis=None, kind="stable")
        bounds = np.searchsorted(segment.ravel()[order], np.arange(LEVELS * size * 2 + 1))
        near = np.sign(vectors) * levels * width
        rests = [np.sqrt(((vectors - np.where(levels >= look, near, 0)) ** 2).sum(axis=1)) for look in (*LOOKS, 1)]
        row = [batch.column(0).to_numpy(), vectors, size, width, (order[: bounds[-1]] // max(size, 1)).astype(np.uint16), bounds.astype(np.int64), np.array(rests)]
        yield pa.RecordBatch.from_pylist([{f.split()[0]: v.tobytes() if isinstance(v, np.ndarray) else v for f, v in zip(_INDEX.split(", "), row)}])


def _search(index: dict, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and exact scores of its ``k`` best vectors in a
    block, and perhaps of some more."""
    ids, size = np.frombuffer(index["ids"], np.int64), index["size"]
    vectors = np.frombuffer(index["vectors"], np.int64).reshape(len(ids), size)
    postings, bounds = np.frombuffer(index["postings"], np.uint16), np.frombuffer(index["bounds"], np.int64)
    rests = np.frombuffer(index["rests"], float).reshape(-1, len(ids))
    queries = np.pad(queries, ((0, 0), (0, max(0, size - queries.shape[1]))))[:, :size]
    terms, lengths = queries.T.astype(float), np.sqrt((queries.astype(float) ** 2).sum(axis=1))

    scores = np.zeros((len(ids), len(queries)))
    order = np.argsort(ids, kind="stable")
    first, last = np.searchsorted(ids[order], query_ids), np.searchsorted(ids[order], query_ids, "right")
    for q, (a, b) in enumerate(zip(first, last)):
        scores[order[a:b], q] = -np.inf  # a query isn't its own neighbour

    possible, look = np.isfinite(scores), 0
    for level in range(LEVELS, 0, -1):
        for at in range((LEVELS - level) * size * 2, (LEVELS - level + 1) * size * 2):
            if bounds[at] < bounds[at + 1]:
                component, negative = divmod(at % (size * 2), 2)
                scores[postings[bounds[at] : bounds[at + 1]]] += terms[component] * ((-level if negative else level) * index["width"])
        if level == (*LOOKS, 1)[look]:
            # sums in floating point are off by far less than this factor allows
            slack = rests[look][:, None] * lengths * (1 + 1e-9) + 1e-9 * lengths * (1 + np.abs(vectors).sum(axis=1, dtype=float)[:, None])
            if len(ids) > k:
                least = np.partition(scores - slack, len(ids) - k, axis=0)[len(ids) - k]
                possible = np.isfinite(scores) & (scores + slack >= least)
            look += 1
            if possible.mean() <= FEW:
                break
    for q in range(len(queries)):
        members = np.flatnonzero(possible[:, q])
        yield q, ids[members], vectors[members] @ queries[q]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row that ``is_query`` picks, the ``k`` other rows whose vectors
    have the greatest inner product with its own: (query_id, rank, vec_id,
    score), ties to the smaller id. ``vector`` is an array of whole numbers
    whose products fit a long.

    Rows without an id or with a null in their vector take no part, an empty
    vector scores 0, and a shorter one counts as if it ended with zeros. Rows
    that share a query's id aren't its neighbours; other repeated rows each
    count. The result is exact: every block is searched for every query, in
    blocks of both, and a block gives each query its ``k`` best rows."""
    used = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    rows = used.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
    index = materialize(rows.mapInArrow(_index, _INDEX))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, QUERIES_AT_ONCE):
            asked = _matrix(batch.column(1))
            yield pa.RecordBatch.from_pylist([{"query_ids": batch.column(0).to_numpy().tobytes(), "queries": asked.tobytes()}])

    asked = used.where(is_query).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
    asked = materialize(asked.repartition(max(1, asked.count() // QUERIES_AT_ONCE)).mapInArrow(pack, "query_ids binary, queries binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                for q, ids, scores in _search(row, queries, query_ids, k):
                    best = np.lexsort((ids, -scores))[:k]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query_ids[q])), pa.array(ids[best]), pa.array(scores[best])], ["query_id", "vec_id", "score"])

    # whole blocks meet here, not rows: each query block is searched in each index block
    found = index.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, in steps of 1/1024."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("exact"))
    finite = F.forall("exact", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = rows.where(finite).select("vec_id", F.transform("exact", lambda x: F.floor(1024 * x)).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0, 10)
