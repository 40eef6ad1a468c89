"""Finds phrases whose words occur together far more often than apart.

Texts repeat passages, so words aren't counted text by text. Each text is cut
into chunks at words that a hash picks, wherever they occur; the same passage
then gives the same chunks. A chunk runs on for as many words as a phrase can
reach beyond its end, but only phrases that start before its end count as its
own, so chunks overlap and no occurrence counts twice. Phrases are counted in
the different chunks, times the number of each chunk's occurrences.

A phrase is as rare as its rarest part. So words are counted first, then pairs
of frequent words, then longer phrases made of frequent pairs. What is frequent
is looked up in a bitmap of fixed size; a wrong hit there only costs time,
since every count is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table
from trendscan.operators.ranking import first_per_group
from trendscan.session import materialize, new_folder

MIN_COUNT = 30
MAX_WORDS = 4
SHOWN = 2000
#: A phrase goes if a longer one around it has this percentage of its occurrences.
ABSORBED = 80
SCALE = 2_000_000
#: One word in so many ends a chunk.
CHUNK_WORDS = 32
#: Bits of the map of frequent phrases, whose size doesn't grow with the texts.
MAP_BITS = 1 << 25
_SEED = 42
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of words, and different chunks, that a task works on at a time.
_BYTES_AT_ONCE = 8_000_000
_CHUNKS_AT_ONCE = 200_000
#: ASCII letters in lower case; a full stop for whatever ends a piece of text.
_BYTES = bytes(46 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _cut(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[pa.RecordBatch]:
    """The different chunks of the texts, by batch: lang, chunk, own (the words
    that are its own) and n (its occurrences)."""
    ends: dict[bytes, bool] = {}
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        keys = list(counts)
        columns = [pa.array([k[0] for k in keys]), pa.array([k[1] for k in keys], pa.binary()), pa.array([k[2] for k in keys], pa.int32()), pa.array(list(counts.values()), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "own", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for piece in text.translate(_BYTES).split(b"."):
                words = piece.split()
                if len(words) < chunk_words // 4:  # short pieces recur as they are
                    if words:
                        counts[lang, b" ".join(words), len(words)] += 1
                    continue
                start = 0
                for i, word in enumerate(words):
                    end = ends.get(word)
                    if end is None:
                        end = ends[word] = xxhash.xxh64_intdigest(word, _SEED) % chunk_words == 0
                    if end and i > start:
                        counts[lang, b" ".join(words[start : i + MAX_WORDS - 1]), i - start] += 1
                        start = i
                counts[lang, b" ".join(words[start:]), len(words) - start] += 1
            if len(counts) > _CHUNKS_AT_ONCE:
                yield rows()
            if len(ends) > 1_000_000:
                ends.clear()
    if counts:
        yield rows()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    """Chunks of one language, many at a time."""
    held, size = [], 0

    def by_lang():
        table = pa.Table.from_batches(held)
        for lang in table.column("lang").unique().to_pylist():
            yield lang, table.filter(pc.equal(table.column("lang"), lang))

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > _BYTES_AT_ONCE:
            yield from by_lang()
            held, size = [], 0
    if held:
        yield from by_lang()


def _hashes(words: pa.Array, lang: str) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode(), _SEED)
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()], np.uint64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair of words from theirs."""
    return (first * _ODD + second) * _ODD >> np.uint64(20)


def _listed(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(MAP_BITS)
    return (bitmap[at // np.uint64(64)] >> (at % np.uint64(64))) & np.uint64(1) == 1


def _phrase_counts(chunks: DataFrame, lengths: tuple[int, ...], bitmap: np.ndarray | None) -> DataFrame:
    """Occurrences of the phrases of these lengths in (lang, phrase, words,
    count). Given the bitmap of frequent words or pairs, only phrases made of
    them are counted: pairs of words, or longer phrases of pairs."""
    shared = chunks.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, table in _groups(batches):
            words = pa.array(b" . ".join(table.column("chunk").to_pylist()).split(), pa.binary()).dictionary_encode()
            ids, names = words.indices.to_numpy().astype(np.int64), words.dictionary
            stop = names.index(pa.scalar(b".", pa.binary())).as_py()
            row = np.cumsum(ids == stop)
            first = np.searchsorted(row, row) + (row > 0)  # a row but the first begins with a full stop
            place = np.arange(len(ids)) - first
            own = (place >= 0) & (place < table.column("own").to_numpy()[row])
            times = table.column("n").to_numpy()[row]

            if shared.value is not None:
                hashes = _hashes(names, lang)
                listed = _listed(hashes, shared.value)[ids] if lengths[0] == 2 else _listed(_pair(hashes[ids[:-1]], hashes[ids[1:]]), shared.value)
            for length in lengths:
                end = max(0, len(ids) - length + 1)
                inside = own[:end] & (row[:end] == row[length - 1 :])
                if shared.value is not None:
                    for step in range(length if length == 2 else length - 1):  # the words of a pair, or the pairs of a longer phrase
                        inside &= listed[step : step + end]
                good = np.flatnonzero(inside)
                together = ids[good]
                for i in range(1, length):  # one number for each different phrase
                    together = together * len(names) + ids[good + i]
                    if i < length - 1:
                        together = np.unique(together, return_inverse=True)[1]
                if not len(good):
                    continue
                order = np.argsort(together, kind="stable")
                starts = np.flatnonzero(np.diff(together[order], prepend=-1))
                at = good[order[starts]]
                text = [names.take(pa.array(ids[at + i])) for i in range(length)]
                phrase = (pc.binary_join_element_wise(*text, b" ") if length > 1 else text[0]).cast(pa.string())
                sums = np.add.reduceat(times[good[order]], starts)
                for i in range(0, len(at), 50_000):
                    part = slice(i, i + 50_000)
                    n = len(at[part])
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * n), phrase[part], pa.array(np.full(n, length, np.int32)), pa.array(sums[part])], ["lang", "phrase", "words", "count"])

    found = chunks.mapInArrow(run, "lang string, phrase string, words int, count long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def _bitmap(frequent: DataFrame, words: int) -> np.ndarray:
    """A map of MAP_BITS bits, set for the hashes of these words or pairs."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, table in _groups(batches):
            hashes = _hashes(pa.array(" ".join(table.column("phrase").to_pylist()).encode().split()), lang)
            hashes = hashes if words == 1 else _pair(hashes[::2], hashes[1::2])
            yield pa.RecordBatch.from_arrays([pa.array((hashes % np.uint64(MAP_BITS)).astype(np.int64))], ["at"])

    at = frequent.select("lang", "phrase").mapInArrow(places, "at long")
    rows = at.groupBy(F.expr("at div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toPandas()
    bitmap = np.zeros(MAP_BITS // 64, np.int64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, lang: str = "lang", text: str = "text", chunk_words: int = CHUNK_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``min_count`` times or more in
    their language, as (lang, phrase, words, count), and the number of words of
    each language, as (lang, n). A null text is empty, a null language ``und``.
    The length of chunks changes the cost, not the result."""
    folder = new_folder(docs.sparkSession, "chunks")
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    chunks = texts.mapInArrow(partial(_cut, chunk_words=chunk_words), "lang string, chunk binary, own int, n long").groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n"))
    chunks.write.option("compression", "zstd").parquet(folder)
    chunks = docs.sparkSession.read.parquet(folder)
    levels, bitmap = [], None
    for lengths in ((1,), (2,), (3, 4)):
        levels.append(materialize(_phrase_counts(chunks, lengths, bitmap).where(F.col("count") >= min_count)))
        bitmap = _bitmap(levels[-1], lengths[0]) if lengths[0] < 3 else None
    return levels[0].unionByName(levels[1]).unionByName(levels[2]), chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, shown: int = SHOWN, absorbed: int = ABSORBED, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``shown`` phrases of each language, of two to four words, that hold
    together best: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and
    ``n`` all words of the language. The score is the share of the parts'
    occurrences that are the phrase's, in millionths. A phrase goes if it mostly
    occurs within a longer one: in ``absorbed`` percent of cases or more. Case
    counts only outside ASCII; punctuation and line ends part phrases."""
    frequent, sizes = frequent_phrases(docs, min_count, lang, text)
    phrases = frequent.where("words > 1")
    cuts = phrases.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _words(1, F.col("k")), "right": _words(F.col("k") + 1, F.col("words"))})
    part = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr(f"(cast({SCALE} as decimal(10, 0)) * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = F.array(*(F.when(F.col("words") >= last, _words(first, last - first + 1)) for first in range(1, MAX_WORDS) for last in range(first + 1, MAX_WORDS + 1)))
    around = phrases.select("lang", F.col("phrase").alias("longer"), "count", F.explode(F.array_compact(inner)).alias("phrase")).where("phrase != longer")
    around = around.groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True))).drop("around")
    ranked = first_per_group(kept, shown, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that hold together best in each language of the documents table."""
    return collocations(read_table(spark, folder, "documents"))
