"""Finds benchmark passages in documents with a Wu-Manber multi-pattern search.

The search works on words. Every window of a benchmark text is a pattern. A
table says for each pair of words how far the search may jump when it meets
that pair, because no pattern can end earlier; most pairs are in no pattern,
so most words of clean text are never looked at. Where the jump is zero, the
patterns that end in the pair are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table
from trendscan.session import materialize

WINDOW_WORDS = 10
#: Benchmark text that one pass searches for; more takes more passes. A task
#: holds the windows of this much text, some 20 times its size.
BENCHMARK_BYTES_AT_ONCE = 8 << 20
FOUND = "n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>"
_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
#: Lower-cases A-Z, keeps digits, letters and all of UTF-8 beyond ASCII, and makes the rest spaces.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

Words = tuple[bytes, ...]


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def windows(items: list[tuple[str | None, bytes | None]], size: int = WINDOW_WORDS) -> dict[Words, set[str]]:
    """Every window of ``size`` consecutive words with the items that hold it;
    a shorter text is one window, and one without words has none. The words of
    an item without an id count as hit, but no item is named."""
    found: dict[Words, set[str]] = defaultdict(set)
    for item, text in items:
        w = words(text)
        for start in range(min(1, len(w)) if len(w) < size else len(w) - size + 1):
            found[tuple(w[start : start + size])].update([item] if item is not None else [])
    return found


class Matcher:
    """Finds patterns of one length."""

    def __init__(self, patterns: dict[Words, set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[Words, int] = {}
        self.ending: dict[Words, dict[Words, set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.ending[pattern[-self.block :]][pattern] = items

    def search(self, text: list[bytes]):
        """Yields the end of each occurrence, ascending, with its items."""
        end, length, block = self.length, self.length, self.block
        shift, farthest, size = self.shift.get, self.length - self.block + 1, len(text)
        while end <= size:
            last = tuple(text[end - block : end])
            if jump := shift(last, farthest):
                end += jump
                continue
            items = self.ending[last].get(tuple(text[end - length : end]))
            if items is not None:
                yield end, items
            end += 1


def matchers(patterns: dict[Words, set[str]]) -> list[Matcher]:
    by_length: dict[int, dict[Words, set[str]]] = defaultdict(dict)
    for pattern, items in patterns.items():
        by_length[len(pattern)][pattern] = items
    return [Matcher(own, length) for length, own in sorted(by_length.items())]


def find(text: bytes | None, search: list[Matcher], before: dict | None = None) -> dict:
    """The number of words, the hit stretches of words and the items found,
    together with what an earlier pass over the same text found."""
    w = words(text)
    stretches = [(h["start"], h["end"]) for h in before["hits"]] if before else []
    items = set(before["items"]) if before else set()
    for matcher in search:
        for end, found in matcher.search(w):
            items |= found
            start = end - matcher.length
            if stretches and stretches[-1][0] <= start <= stretches[-1][1]:
                stretches[-1] = (stretches[-1][0], max(end, stretches[-1][1]))
            else:
                stretches.append((start, end))
    merged: list[list[int]] = []
    for start, end in sorted(stretches):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return {"n_words": len(w), "hits": [{"start": a, "end": b} for a, b in merged], "items": sorted(items)}


def _finder(items: list[tuple[str | None, bytes | None]], window_words: int):
    patterns = windows(items, window_words)
    built: list[Matcher] = []

    @F.arrow_udf(f"struct<{FOUND}>")
    def finder(texts: pa.Array, before: pa.Array) -> pa.Array:
        if patterns and not built:
            built.extend(matchers(patterns))
        return pa.array([find(t.as_py(), built, b.as_py()) for t, b in zip(texts, before)], _FOUND)

    return finder


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, found: str, text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with a column named ``found`` (:data:`FOUND`): the document's
    words, its hit stretches of words, and the ids of the items found.

    ``benchmark`` has ``item_id`` and ``text``. Only its texts travel to the
    tasks, :data:`BENCHMARK_BYTES_AT_ONCE` at a time; documents are never
    shuffled. Null and empty texts have no words; repeated items count once;
    an empty benchmark finds nothing."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = size // BENCHMARK_BYTES_AT_ONCE + 1
    docs = docs.withColumn(found, F.lit(None).cast(f"struct<{FOUND}>"))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()
        finder = _finder([(r.item, r.text) for r in part], window_words)
        docs = docs.withColumn(found, finder(F.col(text).cast("string").cast("binary"), F.col(found)))
        if i + 1 < passes:
            docs = materialize(docs)
    return docs


def hit_words(found: str) -> Column:
    """How many words of the document lie in a hit stretch."""
    return F.aggregate(F.col(f"{found}.hits"), F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window; columns stay as they are."""
    marked = mark_benchmark_text(docs, benchmark, "_found")
    return marked.where(F.size("_found.hits") == 0).drop("_found")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it is benchmark text and from which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_text(docs, read_table(spark, folder, "benchmark"), "found")
    return marked.select("doc_id", "found.n_words", hit_words("found").alias("n_hit"), "found.items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
