"""Scores text quality from document statistics.

Random Fourier features turn a Gaussian kernel over a few statistics into a
linear model. Each partition sums its part of the normal equations, the driver
solves the small summed system, and isotonic regression turns the raw scores
into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table
from trendscan.session import materialize

#: About how many labelled rows are learnt from, at most; chosen by a hash of the id.
LABELLED_ROWS = 50_000
FEATURES = 256
RIDGE = 1e-3
KEPT_SCORE = 0.3
_PARTS = 16
_SEED = 7

_BYTES = np.arange(256)
_GROUPS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES == 10,
        np.isin(_BYTES, list(b".,;:'\"?-()")),
        np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    ]
).astype(float)


def statistics(text: str | None) -> list[float]:
    """What the score is made of: sizes, kinds of characters and repetition of
    the whole text. A null text is an empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * 14
    data = text.encode("utf-8", "replace")
    n, counts = len(words), Counter(words)
    kinds = _GROUPS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line]
    return [
        np.log(n),
        np.log(sum(map(len, words)) / n),
        np.log(max(map(len, words))),
        *(np.sqrt(kinds / len(data))),
        len(counts) / n,
        max(counts.values()) / n,
        len(set(zip(words, words[1:]))) / max(1, n - 1),
        len(set(lines)) / len(lines),
        min(1.0, len(zlib.compress(data, 1)) / len(data)),
    ]


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos((x - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([z, np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.raw, self.calibrated)


def _statistics_column(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(statistics)

    return of(F.col(text).cast("string"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = LABELLED_ROWS) -> Model | None:
    """Learns from the documents that ``labels`` (doc_id and a 0/1 ``label``)
    covers, from about ``max_rows`` of them; rows without a label are left
    out. A quarter calibrates the scores and isn't fitted. None without labels."""
    labels = labels.select("doc_id", F.col(label).cast("double").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, max_rows / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by max_rows
    rows = materialize(known.select("label", (F.pmod(F.xxhash64("doc_id", F.lit(_SEED)), F.lit(4)) == 0).alias("calibrates"), _statistics_column("text").alias("x")))
    size = len(statistics(None))
    moments = rows.agg(F.count("*"), *(f(F.col("x")[i]) for i in range(size) for f in (F.avg, F.stddev_pop))).first()
    if not moments[0]:
        return None
    rng = np.random.default_rng(_SEED)
    mean, scale = np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6)
    model = Model(mean, scale, rng.normal(size=(size, FEATURES)) / np.sqrt(size), rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, target = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["x"]))
                gram += z.T @ z
                target += z.T @ batch["label"].to_numpy()
        yield pd.DataFrame({"gram": [gram.tobytes()], "target": [target.tobytes()]})

    parts = rows.where("NOT calibrates").coalesce(_PARTS).mapInPandas(sums, "gram binary, target binary").collect()
    gram = sum(np.frombuffer(p.gram).reshape(FEATURES + 1, -1) for p in parts)
    target = sum(np.frombuffer(p.target) for p in parts)
    model = model._replace(weights=np.linalg.solve(gram + RIDGE * max(1.0, gram[-1, -1]) * np.eye(FEATURES + 1), target))

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(x)) @ model.weights)

    held_back = rows.where("calibrates")
    if held_back.isEmpty():
        return model
    steps = IsotonicRegression(featuresCol="raw").fit(held_back.select("label", raw("x").alias("raw")))
    return model._replace(raw=steps.boundaries.toArray(), calibrated=steps.predictions.toArray())


def score(text: str, model: Model | None) -> Column:
    """The chance that a text is good, from 0 to 1; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.array([statistics(t) for t in batch])) if len(batch) else [], dtype=float)

    return of(F.col(text).cast("string"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = KEPT_SCORE) -> DataFrame:
    """The documents that score ``least`` or more; columns stay as they are.
    Without any labels all documents stay."""
    return docs.where(score("text", fit(docs, labels)) >= least)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are only for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt without the held-out labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEPT_SCORE).cast("int"))
