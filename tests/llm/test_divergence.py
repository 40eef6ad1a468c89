"""Distances between sources, against a plain version. The texts are made up."""

import re
from collections import Counter, defaultdict

import pyarrow as pa

from trendscan.llm import divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, rank int"
LOWER = {i: i + 32 for i in range(65, 91)}


def by_hand(docs, min_documents, shown):
    counts, having, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in docs):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        counts[lang, source].update(terms)
        having[lang].update(set(terms))
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= min_documents]
        sources = [s for own, s in counts if own == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            more = [(own[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, rows, limit in (("pair", pairs, None), ("term", more, shown)):
                ranked = sorted(rows, key=lambda r: (-r[0], r[1].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def check(spark, docs, shown=3):
    frame = spark.createDataFrame([(i, *d, "clash", 1) for i, d in enumerate(docs)], SCHEMA)
    got = sorted(tuple(r) for r in divergence.source_divergence(frame, 2, shown).collect())
    assert got == by_hand(docs, 2, shown)
    return got


def test_equals_a_plain_version(spark, monkeypatch):
    docs = [("en", f"s{i % 4}", " ".join(f"w{chr(97 + i * j % 17)}" for j in range(i % 9 + 1))) for i in range(60)]
    docs += [("de", "a", "Über ÉTÉ über1été"), ("de", "b", "Über ÉTÉ x"), ("de", "empty", None), (None, None, "x y"), (None, "a", "X-Y z"), ("fr", "a", "once"), ("fr", "b", "")]
    docs += [("en", "s1", "long " * 20_000), docs[3], docs[3]]
    whole = check(spark, docs)
    assert ("fr", "a", "pair", "b", 0, 1) in whole
    monkeypatch.setattr(divergence, "SHARES_AT_ONCE", 10)  # many tasks for each language
    assert check(spark, docs) == whole


def test_without_documents(spark):
    assert check(spark, []) == []


def test_terms_are_counted_within_bounded_memory(monkeypatch):
    monkeypatch.setattr(divergence, "ROWS_AT_ONCE", 2)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 3)
    docs = [("en", "a", b"x Y y"), ("en", "b", b"x"), ("en", "a", b"x z"), ("en", "a", b"..."), ("de", "a", b"x")]
    batch = pa.RecordBatch.from_pydict(dict(zip(("lang", "source", "text"), map(list, zip(*docs)))))
    found = [tuple(r.values()) for b in divergence._count(iter([batch, batch.slice(0, 0)])) for r in b.to_pylist()]
    assert found == [("en", "a", "x", 2, 2), ("en", "a", "y", 2, 1), ("en", "a", "z", 1, 1), ("en", "b", "x", 1, 1), ("de", "a", "x", 1, 1)]
