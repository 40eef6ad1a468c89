import hashlib
import os
import random
import re

from trendscan.llm import decontamination
from trendscan.llm.decontamination import benchmark_hits, find, mark_benchmark_text, matchers, windows, without_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_find(text, items, size):
    w, hit, named = plain_words(text), set(), set()
    for item, passage in items:
        p = plain_words(passage)
        for start in range(len(p) - size + 1) if len(p) >= size else range(bool(p)):
            window = p[start : start + size]
            for at in range(len(w) - len(window) + 1):
                if w[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    named.add(str(item))
    return len(w), len(hit), sorted(named)


def test_search_equals_comparing_every_position():
    rng = random.Random(5)
    for _ in range(300):
        make = lambda n: "".join(rng.choice(["a", "B", "é", "9", "c"]) + rng.choice([" ", "\n", "_", "-- "]) for _ in range(n))
        items = [(i, make(rng.randrange(9))) for i in range(4)]
        text = make(rng.randrange(60))
        found = find(text.encode(), matchers(windows([(str(i), t.encode()) for i, t in items], 4)))
        assert (found["n_words"], sum(h["end"] - h["start"] for h in found["hits"]), found["items"]) == plain_find(text, items, 4)


def test_odd_rows_and_several_passes(spark, monkeypatch):
    passage = "the quick brown fox jumps over the lazy dog near the river bank"
    items = [(1, passage), (1, passage), (2, "two words"), (3, None), (4, ""), (None, "nameless item here"), (12, passage + " today")]
    texts = [None, "", "clean text only", f"x {passage.upper()}!", "say two, words; nameless item here", "pad " * 90_000 + passage]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [plain_find(t, items, 10) for t in texts]
    want = [(n, hit, [i for i in named if i != "None"]) for n, hit, named in want]
    for at_once in (8 << 20, 40):
        monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_AT_ONCE", at_once)
        rows = mark_benchmark_text(docs, benchmark, "found").orderBy("doc_id").collect()
        assert [(r.found.n_words, sum(h.end - h.start for h in r.found.hits), sorted(r.found["items"])) for r in rows] == want
    kept = without_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    assert without_benchmark_text(docs, benchmark.limit(0)).count() == len(texts)
    assert without_benchmark_text(docs.limit(0), benchmark).count() == 0


def test_hits_of_the_documents_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = benchmark_hits(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n, hit, named = plain_find(texts[r.doc_id], items, 10) if r.contaminated or r.doc_id % 9 == 0 else (r.n_words, 0, [])
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, hit, len(named), hashlib.sha256(",".join(named).encode()).hexdigest())
