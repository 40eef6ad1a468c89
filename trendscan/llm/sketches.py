"""Fingerprints of documents that can be merged and compared at any length.

A document's sketch keeps every word-shingle hash below a fixed share of all
hash values. The same shingle is kept or left out in every document alike, so
the overlap of two sketches estimates the overlap of their texts, also of a
short one within a long one, and the sketch of two texts together is the union
of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: High, so that also a short text keeps hashes which a longer one around it keeps too.
KEPT_SHARE = 3 / 4
#: Hashes are cut to this many hexadecimal digits; chance matches stay rare within a pair.
_DIGITS = 12


def add_sketch(docs: DataFrame, text: str, sketch: str, shingle_words: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> DataFrame:
    """``docs`` with the sketch of ``text`` as an ascending array of longs.

    Words are split at white space and lower-cased; a text shorter than a
    shingle is one shingle. If no hash falls below the share, the smallest one
    is kept, so only texts without words (null ones too) have an empty sketch.
    Equal texts have equal sketches.

    A text that lies wholly within a longer one looks unlike it if none of its
    ``n`` shingles falls below the share, which happens with a chance of
    ``(1 - share) ** n``: by default 25 % for 5 words, 6 % for 6, 0.4 % for 8
    and less than one in a million for 15."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.size("_words") - shingle_words + 1
    shingles = F.transform(F.slice("_words", 1, F.greatest(last, F.lit(1))), lambda w, i: F.xxhash64(w, *(F.get("_words", i + n) for n in range(1, shingle_words))))
    hashed = hashed.withColumn("_shingles", shingles).drop("_words")
    kept = F.filter("_shingles", lambda h: h < int(-(2**63) + share * 2**64))
    kept = F.when((F.size(kept) == 0) & (F.size("_shingles") > 0), F.array(F.array_min("_shingles"))).otherwise(F.array_distinct(kept))
    return hashed.withColumn(sketch, F.array_sort(F.transform(kept, lambda h: F.shiftrightunsigned(h, 64 - 4 * _DIGITS)))).drop("_shingles")


def merged(one: str, other: str) -> Column:
    """The sketch of two texts together."""
    return F.array_sort(F.array_union(one, other))


def containment(one: str, other: str) -> Column:
    """The estimated share of the smaller text's shingles that the other text
    has too, from 0 to 1. Two texts without words are alike; one is unlike all
    others."""
    smaller = F.least(F.size(one), F.size(other))
    return F.when(smaller > 0, F.size(F.array_intersect(one, other)) / smaller).otherwise((F.size(one) == F.size(other)).cast("double"))


def as_text(sketch: str) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), _DIGITS, "0")), "")
