import hashlib
import os
import re

from trendscan.llm.pii import personal_data, personal_data_spans, probabilities

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15:
                yield kind, m.start(), m.end()


# made-up addresses, numbers and keys
ODD = [
    None, "", "plain text", "a@b.co@c.de, x@y @z.org é😀 first.last+tag@mail.example.com.", "a@b.c_x@d.com ..q@w.e..r@t.y -@-.-",
    "1.2.3.4.5.6.7.8 and 1.2.3.456 0255.01.1.1 12.34.56.78.", "4111 1111 1111 1111, 4111-1111-1111-1112; 4111111111111111 5 6 7  1",
    "+1 (212) 555-0187 +1+44 20 7946 0958- +12 +1234567890123456 ++49(0)30.1234567", 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"',
    "a" * 20_000 + "@", "1" * 9_000 + " 2" * 20_000, "a@b" + ".c" * 60_000 + " 1.2.3.4", "+1" + "(" * 9_000 + "2", "(1.2.3.4) " * 3000,
]


def test_certain_spans_follow_their_patterns(spark):
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(ODD)] + [(None, ODD[3], "k")], "doc_id long, text string, spans string")
    rows = personal_data(docs).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        want = list(plain_spans(ODD[3 if r.doc_id is None else r.doc_id]))
        assert [(s.kind, s.start, s.end) for s in r.spans if s.certain] == want
    assert personal_data(docs.limit(0)).count() == 0


def test_unreliable_labelers_count_less():
    # the last labeler votes at random, the others agree
    counts = {("ip", (a, a, b)): 500 for a in (0, 1) for b in (0, 1)}
    likely = probabilities(counts)
    assert min(likely["ip", (1, 1, b)] for b in (0, 1)) > 0.9 and max(likely["ip", (0, 0, b)] for b in (0, 1)) < 0.1


def test_documents_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    secrets = set()
    for r in rows:
        want = list(plain_spans(texts[r.doc_id]))
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, _, _ in want) for kind in PLAIN)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        found = {tuple(s.split(":")) for s in r.spans.split(",") if s}
        assert {(k, str(a), str(b)) for k, a, b in want} <= found
        secrets |= {(r.doc_id, texts[r.doc_id][int(a) : int(b)]) for k, a, b in found if k == "secret"}
    quoted = {(i, m[1]) for i, t in texts.items() for m in re.finditer(r'(?:token|key|secret|password) = "(\w{20,})"', t)}
    assert quoted and quoted <= secrets and len(secrets) < 1.2 * len(quoted)
