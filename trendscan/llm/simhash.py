"""Near-duplicate documents by 64-bit similarity fingerprints.

Each bit of a document's fingerprint is the majority vote of its word
shingles' hashes, so texts that share most shingles differ in few bits. Pairs
within a few bits are found by multi-index hashing: fingerprints are cut into
segments, and two that are close overall must be very close in some segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.graph import components
from trendscan.llm.tables import read_table, row_key
from trendscan.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fewer segments mean longer keys: more lookups for each fingerprint, but fewer chance matches.
SEGMENTS = 3
HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number: words split
    at ASCII white space with A-Z lower-cased. A text shorter than a shingle is
    one shingle; without words it is 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(starts) - last].tolist(), ends[last:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column, as a long column."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return of(F.col(text).cast("string").cast("binary"))


def segment_keys(max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> list[tuple[int, int, list[int]]]:
    """How to look fingerprints up: for each segment its lowest bit, its width
    and the masks that change it within its search radius.

    With ``max_distance = segments * r + a``, two fingerprints that close agree
    up to ``r`` bits in one of the first ``a + 1`` segments or up to ``r - 1``
    bits in one of the others."""
    radius, extra = divmod(max_distance, segments)
    bounds = [64 * i // segments for i in range(segments + 1)]
    return [
        (low, high - low, [sum(1 << bit for bit in flipped) for n in range(radius + (i <= extra)) for flipped in combinations(range(high - low), n)])
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ]


def near_links(marked: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs of fingerprints at most ``max_distance`` bits apart that lie in
    different groups. ``marked``: distinct ``fp`` with their ``part``."""
    tables = segment_keys(max_distance, segments)

    def key(i: int, low: int, width: int):
        return F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1)).bitwiseOR(F.lit(i << 56))

    stored = marked.select("fp", "part", F.explode(F.array(*(key(i, low, width) for i, (low, width, _) in enumerate(tables)))).alias("key"))
    asked = marked.select(
        F.col("fp").alias("near"),
        F.col("part").alias("near_part"),
        F.explode(F.array(*(key(i, low, width).bitwiseXOR(F.lit(mask)) for i, (low, width, masks) in enumerate(tables) for mask in masks))).alias("key"),
    )
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("near"))) <= max_distance
    return asked.join(stored, (asked["key"] == stored["key"]) & (F.col("near") < F.col("fp")) & (F.col("part") != F.col("near_part")) & close).select("near", "fp")


def group_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """The group of every fingerprint that is linked to another one, as (node,
    component). ``distinct`` has the different fingerprints as ``fp``.

    Copies of one text with small edits differ in the few bits whose votes were
    close, so most of them are chained by single-bit steps. Those steps are
    looked up first, at most one for each set bit; the wider search then skips
    pairs whose group is known, and a large group doesn't return all its pairs."""
    bits = [F.lit(_signed(1 << bit)) for bit in range(64)]
    one_less = F.array(*(F.when(F.col("fp").bitwiseAND(bit) != 0, F.col("fp").bitwiseXOR(bit)) for bit in bits))
    steps = distinct.select("fp", F.explode(one_less).alias("near")).where("near IS NOT NULL")
    chained = components(steps.join(distinct.select(F.col("fp").alias("near")), "near").select("near", "fp"))
    marked = materialize(distinct.join(chained, distinct["fp"] == chained["node"], "left").select("fp", F.coalesce("component", "fp").alias("part")))
    wide = near_links(marked, max_distance, segments)
    return components(wide.unionByName(chained.select(F.col("component").alias("near"), F.col("node").alias("fp"))))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document with its fingerprint and its group: (doc_id, row_key,
    fp, component_id, component_key). ``max_distance`` is 1 or more.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits, and a group is everything that links reach;
    ``component_id`` is its smallest id. Texts that are null, empty or only
    white space have fingerprint 0. ``row_key`` is a hash of id and text, so
    repeated rows share it, and ``component_key`` is that of the group's first
    row. A group whose ids are all null has a null ``component_id``.

    Equal fingerprints are one node, so copies never meet in pairs."""
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), fingerprints(text, shingle_words).alias("fp")))
    first = rows.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first"))
    first = materialize(first)
    groups = group_fingerprints(first.select("fp"), max_distance, segments)
    named = first.join(groups, first["fp"] == groups["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component").select("fp", F.col("smallest.doc_id").alias("component_id"), F.col("smallest.row_key").alias("component_key"))
    return rows.join(named, "fp").select("doc_id", "row_key", "fp", "component_id", "component_key")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the
    smallest ``doc_id`` stays, once. Columns stay as they are."""
    groups = near_duplicates(docs, shingle_words, max_distance)
    kept = groups.where("row_key = component_key").select(F.col("row_key").alias("_row_key")).distinct()
    keyed = docs.withColumn("_row_key", row_key("doc_id", "text"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id of its group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
