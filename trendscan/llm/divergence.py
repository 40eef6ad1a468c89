"""How far the vocabulary of each source lies from that of the others in its
language, and which words set it apart.

A source's use of a word is its smoothed share of the source's words, in
billionths, so all arithmetic is in whole numbers. Two sources differ by the
sum of the differences of these shares over the language's vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table
from trendscan.operators.ranking import first_per_group
from trendscan.session import materialize

#: What each byte of a text counts as: a letter of ASCII its lower case, another
#: ASCII character a space, and everything else itself, as part of a term.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
MIN_DOCUMENTS = 30
SHOWN_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
#: A task compares so many shares at once at most: terms times sources.
SHARES_AT_ONCE = 4_000_000
#: A task reads so many texts at once, and holds about so many counts.
ROWS_AT_ONCE = 256
TERMS_AT_ONCE = 300_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses each term, and in how many documents, summed
    over as many documents as have ``TERMS_AT_ONCE`` different terms."""
    sources, held = defaultdict(lambda: (Counter(), Counter())), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in sources.items():
            terms = pa.array(uses.keys(), pa.binary()).cast(pa.string())
            numbers = [pa.array(list(map(counts.__getitem__, uses)), pa.int64()) for counts in (uses, documents)]
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(uses)), pa.repeat(source, len(uses)), terms, *numbers], ["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)):
                if terms := text.translate(_TERM_BYTES).split():
                    uses, documents = sources[lang, source]
                    held -= len(uses)
                    uses.update(terms)
                    documents.update(set(terms))
                    held += len(uses)
            if held > TERMS_AT_ONCE:
                yield from counted()
                sources.clear()
                held = 0
    yield from counted()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, lang: str = "lang", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Counts of the terms that at least ``min_documents`` documents of their
    language have, as (lang, source, term, count), and the sources, as
    (lang, source), also those without such terms. Nulls are empty texts.

    Each task counts its own documents first, so a frequent term is a few rows
    for each task, and all counts of a term meet in one shuffle."""
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    found = plain.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count, "lang string, source string, term string, count long, documents long")
    summed = found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    having = F.sum("documents").over(Window.partitionBy("lang", "term"))  # as many rows as sources
    counts = summed.withColumn("having", having).where(F.col("having") >= min_documents)
    return materialize(counts.select("lang", "source", "term", "count")), plain.select("lang", "source").distinct()


def _share(count: str) -> Column:
    """1 plus the smoothed share in billionths; exact, as a product of 38 digits fits."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({count} + {SMOOTHING} as decimal(20, 0))) div cast(n + {SMOOTHING} * v as decimal(20, 0))")


def _distances(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The distance of each pair of sources over the terms in ``rows``, which
    hold each source once without a term. Only terms that one of two sources
    has are compared; all others differ alike."""
    missing = rows[rows["term"].isna()].sort_values("source")
    rows = rows[rows["term"].notna()]
    sources, absent = missing["source"].to_numpy(), missing["share"].to_numpy(np.int64)
    at = np.searchsorted(sources, rows["source"].to_numpy())
    terms, term = np.unique(rows["term"].to_numpy(), return_inverse=True)
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[at, term] = rows["share"]
    present = np.zeros(shares.shape, bool)
    present[at, term] = True
    twice, both = (np.zeros((len(sources), len(sources)), np.int64) for _ in range(2))
    for one, own in enumerate(present):
        apart = np.abs(shares[:, own] - shares[one, own])
        twice[one] = (apart * (2 - present[:, own])).sum(axis=1)  # a term that both have is met from both sides
        both[one] = present[:, own].sum(axis=1)
    have = present.sum(axis=1)
    neither = len(terms) - have[:, None] - have + both
    value = (twice + twice.T) // 2 + neither * np.abs(absent[:, None] - absent)
    one, other = np.divmod(np.arange(value.size), len(sources))
    return pd.DataFrame({"lang": key[0], "source": sources[one], "item": sources[other], "value": value.ravel()})[one != other]


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, shown: int = SHOWN_TERMS, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Each source's distance from the other sources of its language (part
    ``pair``), and the ``shown`` terms that it uses more than the language as a
    whole (part ``term``): (lang, source, part, item, value, rank).

    Null texts, languages and sources are empty strings, and repeated rows
    count each time. A source without terms still has its pairs; where no term
    is in ``min_documents`` documents, all distances are 0. Values are
    billionths; equal ones rank by item."""
    counts, sources = term_counts(docs, min_documents, lang, source, text)
    in_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"))
    sizes = in_lang.groupBy("lang").agg(F.count("*").alias("v"), F.sum("count").alias("n"))
    totals = sources.join(sizes.select("lang", "v"), "lang", "left").join(counts.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left").fillna(0)
    parts = F.greatest(F.lit(1), F.ceil(F.col("v") * F.count("*").over(Window.partitionBy("lang")) / SHARES_AT_ONCE))
    totals = materialize(totals.withColumn("parts", parts.cast("int")))
    used = counts.join(totals, ["lang", "source"]).withColumn("share", _share("count"))

    usual = in_lang.join(sizes, "lang").select("lang", "term", _share("count").alias("usual"))
    more = used.join(usual, ["lang", "term"]).where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    order = [F.desc("value"), F.asc("item")]
    terms = first_per_group(more, shown, ["lang", "source"], order)

    dealt = used.select("lang", F.pmod(F.hash("term"), "parts").alias("part"), "source", "term", "share")
    absent = F.when(F.col("v") > 0, _share("0")).otherwise(0)
    each = totals.select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "source", F.lit(None).cast("string").alias("term"), absent.alias("share"))
    apart = dealt.unionByName(each).groupBy("lang", "part").applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))  # as many rows as sources

    columns = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), F.col("rank").cast("int").alias("rank"))
    return columns(pairs, "pair").unionByName(columns(terms, "term"))


def divergence_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of every source in the documents table."""
    return source_divergence(read_table(spark, folder, "documents"))
