"""Byte-pair merging against the tokenizer library, and an exact round trip."""

import random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bazaarflow.llm.merges import decode_documents, encode_documents, rank_file, vocabulary

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Made-up texts with odd spacing, scripts, control strings and words of one letter repeated.
TEXTS = ["", None, "The cat's  hat\n\n ran. ", "été\t\tçà 12345", "<|endoftext|> it's", "\x1c \x85　 a",
         "한국어 텍스트 😀😀 done", "word " * 20000, "x" * 5001, "ab" * 3000, "aaa aaaa aaaaa", "\x00"]


def library():
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=vocabulary(rank_file()).ranks, special_tokens={})


def test_documents_equal_library(spark):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("abcest '1\n", k=400)) for _ in range(50)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)] + [(None, "a b", "", ""), (2, "a", "", "")],
                                 "doc_id long, text string, ids string, decoded string")
    ids = encode_documents(docs, rank_file())
    assert ids.count() == len(texts) + 2
    rows = {(r.doc_id, len(r.ids)): r for r in decode_documents(ids, rank_file()).collect()}
    for k, text in enumerate(texts):
        want = library().encode_ordinary(text or "")
        row = rows[k, len(want)]
        assert row.ids == want and row.decoded == (text or "").encode()
    assert encode_documents(docs.limit(0), rank_file()).collect() == []


def test_missing_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64])], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in decode_documents(rows, rank_file()).orderBy("doc_id").collect()] == [b"", b"", b"a"]


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_any_text_equals_library(text):
    assert vocabulary(rank_file()).encode(text).tolist() == library().encode_ordinary(text)
