import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from trendscan.llm import token_files
from trendscan.llm.token_files import decode, encode, read_token_files, token_file_contents, write_token_files
from trendscan.llm.tokens import Encoder


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1))))
def test_codes_are_reversible(numbers):
    control, data = encode(np.array(numbers, "<u4"))
    assert len(control) == -(-len(numbers) // 4) and len(data) == sum(max(1, -(-n.bit_length() // 8)) for n in numbers)
    assert decode(control, data, len(numbers)).tolist() == numbers


def expected(rows, tokenizer):
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        yield doc_id, start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)


def test_odd_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(5, None), (-3, ""), (9, "é😀 \n\n x"), (7, "many words " * 60_000), (None, "no id"), (8, "twice"), (8, "twice")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, ids string")
    found = read_token_files(write_token_files(docs, str(tmp_path / "t"), path)).collect()
    assert {(r.doc_id, r.start, len(r.ids) // 4, zlib.crc32(r.ids)) for r in found} == set(expected(rows, Tokenizer.from_file(path)))
    assert len(found) == len(rows)
    assert read_token_files(write_token_files(docs.limit(0), str(tmp_path / "e"), path)).count() == 0


def test_documents_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sorted(map(tuple, token_file_contents(spark, folder).collect())) == list(expected(rows, tokenizer))


def test_documents_encoded_together_decode_alone():
    made = np.random.default_rng(0)
    counts = made.integers(0, 9, 300)
    ranks = (2.0 ** made.uniform(0, 32, counts.sum())).astype("<u4")
    for count, code, end in zip(counts, token_files.encode_documents(ranks, counts), np.cumsum(counts)):
        controls = -(-count // 4)
        assert token_files.decode(code[:controls], code[controls:], count).tolist() == ranks[end - count : end].tolist()


def test_plain_words_are_encoded_as_the_tokenizer_does(tmp_path):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Plain words, wordsInside one  another", "it's We'll O'sound x1 1x é a", " lead\nline end "]
    for added in (None, AddedToken("words"), AddedToken("words", single_word=True)):  # an added token comes before the model
        if added:
            own.add_tokens([added])
        own.save(path := str(tmp_path / "tokenizer.json"))
        encoder = Encoder(path)
        assert encoder.whole_words == (added is None)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [own.encode(t, add_special_tokens=False).ids for t in texts]
