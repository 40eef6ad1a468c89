import os
from collections import Counter, defaultdict

from trendscan.llm.boilerplate import documents_without_boilerplate, without_widespread_lines

FOOTER = "All rights are reserved here"
OWN = "line number {} of document {} says something of its own"


def shingles(line):
    words = line.lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def copied(texts, wide, count):
    """Each copy of a text that stands on several sites, with what its copies
    have in common. ``texts`` has the sites of each text."""
    lines = {t: {x.strip(" ") for x in t.split("\n")} & wide for t in texts}
    mostly = [t for t in texts if sum(len(x) for x in set(t.split("\n")) if x.strip(" ") in wide) > len(t) / 2]
    on = defaultdict(set)
    for t in mostly:
        for s in set().union(*map(shingles, t.split("\n"))):
            on[s] |= texts[t]
    rest = {t: set().union(*(shingles(x) for x in t.split("\n") if x.strip(" ") not in wide)) for t in mostly}
    copies = [t for t in mostly if sum(len(on[s]) < 2 for s in rest[t]) <= len(rest[t]) / 2]
    rarest = {t: min((count[x], x) for x in lines[t]) for t in copies}
    source = {t: min(rarest[c] for c in copies if rarest[t][1] in lines[c]) for t in copies}
    return {t: s for t, s in source.items() if len(set().union(*(texts[c] for c in copies if source[c] == s))) > 1}


def plain(rows, min_sites=5, min_words=1):
    """The same rule by comparing every line with every other one."""
    sites, origins, texts, count = defaultdict(set), defaultdict(set), defaultdict(set), Counter()
    for _, text, site in rows:
        texts[text or ""] |= {site} - {None}
        for line in set((text or "").split("\n")):
            if len(line.split()) >= min_words or len(line.strip()) >= 20:
                sites[line.strip(" ")] |= {site} - {None}
                count[line.strip(" ")] += 1
    wide = {line for line, s in sites.items() if len(s) >= min_sites}
    source = copied(texts, wide, count)
    for text, on in texts.items():
        for line in {x.strip(" ") for x in text.split("\n")} & wide:
            origins[line] |= {source[text]} if text in source and on else on
    wide = {line for line in wide if len(origins[line]) >= min_sites}
    return {(i, t if t is None else "\n".join(x for x in t.split("\n") if x.strip(" ") not in wide)) for i, t, _ in rows}


def test_lines_on_many_sites_go_and_copied_texts_stay(spark):
    rows = [(i, "\n".join([*(OWN.format(n, i) for n in range(4)), f" {FOOTER} " if i % 2 else FOOTER, "Yes."]), f"site{i % 7}") for i in range(30)]
    rows += [(100 + i, "\n".join(OWN.format(n, "copied") for n in range(9)), f"site{i % 9}") for i in range(40)]
    rows += [(200 + i, f"Only one site repeats this line\n{OWN.format(1, i)}", "site1") for i in range(30)]
    rows += [(300 + i, f"Exactly {4 + k} sites repeat this line\n" + OWN.format(k, i) * 2, f"site{i}") for k in range(3) for i in range(4 + k)]
    rows += [(400, None, "site1"), (401, "", None), (402, FOOTER, None), (None, f"{FOOTER}\nrow without an id", "site2"), (1, rows[1][1], rows[1][2])]
    rows += [(403, "\n".join([FOOTER, "a very long line " * 50_000]), "site1")]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, source string, line string, size int")
    cleaned = without_widespread_lines(docs, removed="removed")
    assert cleaned.columns == [*docs.columns, "removed"]
    found = cleaned.collect()
    assert len(found) == len(rows) and {(r.doc_id, r.text) for r in found} == plain(rows)
    assert {r.removed for r in found if r.doc_id is not None and r.doc_id < 30} == {2} and {r.removed for r in found if 100 <= (r.doc_id or 0) < 300} == {0}
    assert without_widespread_lines(docs.limit(0)).count() == 0


def test_short_texts_that_share_a_long_passage_lose_it(spark):
    passage = " ".join(f"shared{n}" for n in range(60))
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    rows = [(i, f"{own(i, 40)}\n{passage}", f"site{i}") for i in range(10)] + [(10, f"{own(10, 900)}\n{passage}", "site3")]
    # articles that were copied as a whole, some with an edited line, all under one notice
    article = lambda a, edited: [f"{own(f'{a}p{p}', 12)} {'edited' if p == edited else 'as'} written {own(f'{a}q{p}', 12)}" for p in range(8)]
    rows += [(100 + 10 * a + i, "\n".join([*article(a, i), "This notice stands under every article"]), f"site{i}") for a in range(6) for i in range(10)]
    found = {r.doc_id: r.text for r in without_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: "\n".join(x for x in t.split("\n") if x != passage and "notice" not in x) for i, t, _ in rows}


def test_long_lines_of_few_words_go(spark):
    gone = ["版权所有，未经许可不得转载", "สงวนลิขสิทธิ์ทั้งหมด", "https://example.com/terms-of-use"]
    stay = ["Read more", "更多", "\t" * 30]
    rows = [(i, "\n".join([f"{OWN.format(n, i)} and goes on for a while" for n in range(5)] + gone + stay), f"site{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in without_widespread_lines(docs, min_words=3).collect()}
    assert found == {i: "\n".join(x for x in t.split("\n") if x not in gone) for i, t, _ in rows}
    # by default short menu lines go too, and only the blank line stays
    found = {r.doc_id: r.text for r in without_widespread_lines(docs).collect()}
    assert found == {i: "\n".join(x for x in t.split("\n") if x not in gone + stay[:2]) for i, t, _ in rows}


def test_documents_table_equals_comparing_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    found = documents_without_boilerplate(spark, folder).collect()
    assert {(r.doc_id, r.text) for r in found} == plain(rows) and sum(r.removed_lines for r in found) > 100
