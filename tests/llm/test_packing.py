import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trendscan.llm.packing import pack_documents, packed_documents, place
from trendscan.llm.tokens import Encoder

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def tokenizer(name):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return t


PLAIN = {name: tokenizer(name) for name in FILES}
CACHED = {name: Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in FILES}


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text("aZé 's.,!9²\n\t\x1c\x85 ́ж<|>-«_", max_size=40)))
def test_ids_equal_those_of_the_text_encoded_at_once(text):
    for name in FILES:
        ids = np.frombuffer(CACHED[name].encode([text])[0], "<u4").tolist()
        assert ids == PLAIN[name].encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=40))
def test_place_fills_sequences_exactly(lengths):
    pieces, left, count = place(lengths, 64)
    taken = {i: [] for i in range(len(lengths))}
    sequences = {}
    for p in pieces:
        taken[p.document].append((p.start, p.length))
        sequences.setdefault(p.sequence, []).append((p.offset, p.length))
    for document, start, length in left:
        taken[document].append((start, length))
    for i, parts in taken.items():
        assert sorted(s for s, _ in parts) == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) == lengths[i]
    assert len(sequences) == count and sum(n for *_, n in left) < 64
    for parts in sequences.values():
        assert sum(n for _, n in parts) == 64 and sorted(o for o, _ in parts) == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()


def test_long_documents_are_spread_over_sequences():
    pieces, _, _ = place([30, 30, 30, 30, *[2] * 4], 32)
    long = [p.sequence for p in pieces if p.length == 30]
    assert sorted(long) == [0, 1, 2, 3]


def test_pieces_rebuild_every_document(spark):
    texts = [None, "", "a", "word " * 9000, "same text", "same text", "<|endoftext|> stays text"]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, "no id", "x", 5)], "doc_id long, text string, ids string, `offset` int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    rows = pack_documents(docs, path).collect()
    for i, text in enumerate(texts):
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == PLAIN[FILES[0]].encode(text or "", add_special_tokens=False).ids + [2]
        assert {r.doc_tokens for r in parts} == {len(ids)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for parts in sequences.values():
        size = sum(n for _, n in parts)
        assert size == 4096 or size & (size - 1) == 0
    assert pack_documents(docs.limit(0), path).count() == 0


def test_checksums_of_the_documents_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = packed_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = np.array(PLAIN[FILES[0]].encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
