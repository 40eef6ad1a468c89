"""Phrases that hold together, against a plain version. The texts are made up."""

import random
import re
from collections import Counter, defaultdict

from trendscan.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n int"
LOWER = {i: i + 32 for i in range(65, 91)}


def by_hand(docs, least, shown):
    found, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                found[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in found.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in able.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            around = [b for q, b in able.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:shown], 1)]
    return sorted(out)


def check(spark, docs, least=3, shown=50):
    frame = spark.createDataFrame([(i, *d, "clash", 1) for i, d in enumerate(docs)], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(frame, least, shown).collect())
    assert got == by_hand(docs, least, shown)
    return got


def test_equals_a_plain_version(spark):
    made = random.Random(3)
    docs = []
    for i in range(120):
        words = [made.choice("the of New york City été ÉTÉ a b c state - 7 x y z".split(" ")) for _ in range(made.randrange(90))]
        docs.append((made.choice(["en", "de", None]), "".join(w + made.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for w in words)))
    docs += [("en", None), ("en", ""), (None, "..."), ("fr", "too short"), ("en", "again and " * 5000), *[docs[5]] * 20]
    whole = check(spark, docs)
    assert len(whole) > 50
    frame = spark.createDataFrame([(i, *d, "clash", 1) for i, d in enumerate(docs)], SCHEMA)
    counts = [sorted(tuple(r) for r in phrases.frequent_phrases(frame, 3, chunk_words=n)[0].collect()) for n in (2, 3, 32)]
    assert counts[0] == counts[1] == counts[2]  # also with many chunks that overlap
    assert len(check(spark, docs, shown=2)) == 6


def test_without_documents(spark):
    assert check(spark, []) == []
