"""Exact search for the greatest inner products, against a search by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendscan.llm import nearest

SCHEMA = "vec_id long, vector array<long>, ids string"


def by_hand(rows, picked, k):
    whole = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = []
    for q, asked in whole:
        if picked(q):
            scored = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in whole if i != q)
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def found(spark, rows, picked, k):
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in nearest.top_inner_products(frame, picked, k).collect())


@pytest.mark.parametrize("spread", [1, 1000])
def test_equals_a_search_by_hand(spark, monkeypatch, spread):
    made = np.random.default_rng(5)
    centres = made.normal(size=(6, 12))
    rows = [(i, [int(x) for x in spread * 3 * (centres[i % 6] + 0.3 * made.normal(size=12))]) for i in range(900)]
    assert found(spark, rows, F.col("vec_id") % 30 == 0, 7) == by_hand(rows, lambda i: i % 30 == 0, 7)


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, None), (2, [None, 1]), (3, []), (4, [5]), (5, [2, 2, 9]), (6, [2, 2, 9]), (None, [9, 9]), (7, [-3, -3]), (8, [0, 0])]
    padded = [(i, v and v + [0] * (3 - len(v)) if v != [] else [0] * 3) for i, v in rows]
    assert found(spark, rows, F.lit(True), 4) == by_hand(padded, lambda i: True, 4)
    # a repeated row is twice among the others' neighbours, but never its own
    repeated = found(spark, [*rows, rows[6]], F.col("vec_id") >= 5, 4)
    assert [r[2:] for r in repeated if r[0] == 5][:2] == [(6, 89), (6, 89)] and (6, 6) not in {(r[0], r[2]) for r in repeated}
    assert found(spark, rows, F.lit(False), 4) == [] == found(spark, [], F.lit(True), 4)
    assert found(spark, rows[:1], F.lit(True), 4) == []


def test_stops_before_the_last_level(spark):
    """The proof works: clearly separated vectors need few exact scores."""
    made = np.random.default_rng(1)
    vectors = (1000 * made.normal(size=(4000, 8))).astype(np.int64)
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(4000)), pa.array(vectors.tolist(), pa.list_(pa.int64()))], ["vec_id", "vector"])
    index = next(nearest._index(iter([batch]))).to_pylist()[0]
    scored = [len(ids) for _, ids, _ in nearest._search(index, vectors[:20], np.arange(20), 10)]
    assert min(scored) >= 10 and sum(scored) / len(scored) < 4000 * nearest.FEW
