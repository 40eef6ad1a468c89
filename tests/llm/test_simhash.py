import os
import random

import numpy as np
import xxhash

from trendscan.llm.graph import components
from trendscan.llm.simhash import fingerprint, group_fingerprints, keep_one_of_each_group, near_duplicates, simhash_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


def plain_groups(prints, distance=4):
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= distance:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: root(i) for i in prints}


def test_fingerprint_follows_its_definition():
    for text in ("", " \n", "One", "a b c", "a b c d", "É A\tb a b a b a b", "w\x0bx y\xa0z " * 50):
        assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_components_of_chains_stars_and_loops(spark):
    chain = list(range(0, 120, 3))
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((1000, 1000 + i) for i in range(1, 50)), (7, 7), (1, 2), (2, 1), (1, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(chain, 0), **{1000 + i: 1000 for i in range(50)}, 1: 1, 2: 1}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {p for b in base for n in range(12) for p in [b ^ sum(1 << x for x in {rng.randrange(64) for _ in range(rng.randrange(7))})]} | {0, 2**64 - 1, 2**63}
    signed = {int(np.uint64(p).astype(np.int64)): p for p in prints}
    for distance in (1, 4, 7):
        want = plain_groups(signed, distance)
        found = {r.node: r.component for r in group_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), distance).collect()}
        assert {p: found.get(p, p) for p in signed} == want


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten " * 4
    rows = [(5, text), (3, text + "."), (3, text + "."), (9, None), (8, ""), (7, " "), (None, text), (None, "quite another short text"), (2, "long " * 90_000)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, fp string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 3), (3, 3), (9, 7), (8, 7), (7, 7), (None, 3), (None, None), (2, 2)}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "7", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_groups_of_the_documents_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in texts.items()}
    want = plain_groups(prints)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in simhash_groups(spark, folder).collect()} == {(i, f"{p:016x}", want[i]) for i, p in prints.items()}
