"""Removes lines that many sites repeat, such as licences, footers and
passages pasted everywhere.

What counts is on how many different sites a line stands, not how often. A
HyperLogLog sketch per line estimates that; sketches merge, so each task adds
its share before anything is shuffled. Lines near the threshold are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table, row_key
from trendscan.session import materialize

MIN_SITES = 5
#: With a higher ``min_words``, shorter lines are left alone, unless they have so many characters.
MIN_WORDS, MIN_CHARACTERS = 1, 20
#: Scripts without spaces between words; two characters count as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Only a text with more than this share of widespread lines can be a copy of another one.
COPIED_SHARE = 0.5
#: It is one unless more than this share of its other lines' word shingles stand on its site alone.
OWN_SHARE = 0.5
SHINGLE_WORDS = 4
#: 256 registers, whose standard error is 1.04 / 16; three of those count as near.
_SKETCH_BITS = 8
_NEAR = 3 * 1.04 / 2 ** (_SKETCH_BITS / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _long_enough(line: Column, min_words: int) -> Column:
    words = line.rlike(r"^\s*" + r"\S+\s+" * (min_words - 1) + r"\S")
    return words | line.rlike(rf"\S.{{{MIN_CHARACTERS - 2},}}\S") | line.rlike(rf"(?:{_UNSPACED}.*?){{{2 * min_words}}}")


def _estimate(name: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(name, F.lit(_SKETCH_BITS)))


def _shingles(line: Column) -> Column:
    """Hashes of a line's word shingles; a shorter line is one shingle."""
    words = F.filter(F.split(F.lower(line), r"\s+"), lambda w: w != "")
    starts = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return F.transform(starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, SHINGLE_WORDS)))


def _copies(texts: DataFrame, seen: DataFrame) -> DataFrame:
    """The texts that are copies of others, as (content, source): all copies of
    one text, edited ones too, share their ``source``. Copies that stay within
    one site have none.

    ``texts`` has content, site and text, ``seen`` the widespread lines of each
    content. Pages that only share a long passage aren't copies: what else they
    say stands on their own site alone."""
    rare = F.min(F.struct("texts", "line")).alias("rare")
    mostly = seen.select("content", "size", "line", "length", "texts").distinct().groupBy("content").agg(F.sum("length").alias("length"), F.max("size").alias("size"), F.collect_set("line").alias("lines"), rare)
    mostly = materialize(mostly.where(F.col("length") > COPIED_SHARE * F.col("size")).select("content", "lines", "rare"))
    found = texts.join(mostly.select("content"), "content", "left_semi").groupBy("content").agg(F.min("site").alias("first"), F.max("site").alias("last"), F.first("text").alias("text"))
    found = materialize(found.join(mostly, "content"))

    broken = found.select("content", "first", "last", "lines", F.explode(F.array_distinct(F.split("text", "\n"))).alias("text"))
    pieces = broken.select("content", "first", "last", (~F.array_contains("lines", _line_hash(F.col("text")))).alias("rest"), F.explode(_shingles(F.col("text"))).alias("shingle"))
    shared = pieces.groupBy("shingle").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("rest").alias("rest")).where("rest AND first != last").select("shingle", F.lit(0).alias("own"))
    rest = pieces.where("rest").select("content", "shingle").distinct().join(shared, "shingle", "left")
    own = rest.groupBy("content").agg(F.avg(F.coalesce("own", F.lit(1))).alias("own")).where(F.col("own") > OWN_SHARE)
    copies = materialize(found.join(own, "content", "left_anti").select("content", "first", "last", "lines", "rare"))

    # an edited copy may lack the rarest line of the others, but its own rarest line leads to theirs
    leads = copies.select(F.explode("lines").alias("line"), "rare").groupBy("line").agg(F.min("rare").alias("rare")).select("line", F.col("rare.line").alias("source"))
    named = copies.select("content", "first", "last", F.col("rare.line").alias("line")).join(leads, "line")
    wide = named.groupBy("source").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first != last").select("source")
    return named.join(wide, "source", "left_semi").select("content", "source")


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The widespread lines of each row, as (row_key, line): hashes of the row
    and of the line without outer spaces.

    A line is widespread if it stands on ``min_sites`` sites or more, where all
    copies of one text count as one site. So the lines of a text that was copied
    to many sites as a whole stay: they are its content, and finding copies is
    another job's work. Rows without a site don't count as one."""
    texts = docs.select(row_key(doc_id, text).alias("row_key"), F.xxhash64(F.col(text).cast("string")).alias("content"), F.col(site).cast("string").alias("site"), F.col(text).cast("string").alias("text"))
    lines = texts.select("row_key", "content", "site", F.length("text").alias("size"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("text"))
    lines = lines.where(_long_enough(F.col("text"), min_words))
    lines = lines.select("row_key", "content", "site", "size", _line_hash(F.col("text")).alias("line"), F.length("text").alias("length"))
    wide = lines.groupBy("line").agg(_estimate("site").alias("sites"), F.count("*").alias("texts"))
    wide = materialize(wide.where(F.col("sites") >= min_sites * (1 - _NEAR)).select("line", "texts"))
    seen = materialize(lines.join(wide, "line").distinct())
    counted = seen.where("site IS NOT NULL").select("content", "site", "line").distinct().join(_copies(texts, seen), "content", "left")
    counted = materialize(counted.select("line", "site", F.coalesce(F.col("source").cast("string"), F.concat(F.lit("site "), "site")).alias("origin")).distinct())
    estimates = materialize(counted.groupBy("line").agg(F.least(_estimate("site"), _estimate("origin")).alias("sites")))
    near = estimates.where(F.abs(F.col("sites") - min_sites) <= _NEAR * min_sites)
    exact = counted.join(near, "line", "left_semi").groupBy("line").agg(F.least(F.count_distinct("site"), F.count_distinct("origin")).alias("sites"))
    sure = estimates.where(F.col("sites") > min_sites * (1 + _NEAR))
    return seen.join(sure.unionByName(exact.where(F.col("sites") >= min_sites)).select("line"), "line").select("row_key", "line")


def without_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without the lines that
    :func:`widespread_lines` finds. All rows stay, also those left with an
    empty text; null texts stay null. ``removed`` names a column to add, with
    the number of lines taken out."""
    gone = widespread_lines(docs, site, min_sites, min_words).groupBy("row_key").agg(F.collect_set("line").alias("_gone"))
    keyed = docs.withColumn("_row_key", row_key())
    found = keyed.join(gone.withColumnRenamed("row_key", "_row_key"), "_row_key", "left")
    lines = F.split(F.col("text"), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_gone", _line_hash(line)))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col("_gone").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long")
    return found.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns), *([count.alias(removed)] if removed else []))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without cross-site boilerplate, and how many lines went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return without_widespread_lines(docs, removed="removed_lines").select("doc_id", "removed_lines", "text")
