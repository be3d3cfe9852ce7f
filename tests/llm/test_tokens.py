"""Token ids, packing and attribution against the reference tokenizer library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bazaarflow.llm.attribution import attribute_tokens
from bazaarflow.llm.packing import best_fit, empty_bins, pack_documents, tokenizer_file
from bazaarflow.llm.tokens import word_bpe

# Made-up texts with odd spacing, scripts and control strings.
TEXTS = ["", None, "The cat's  hat\n\n ran. ", " x", "a  b　　 c", "été\t\tçà et là 12345",
         "<|endoftext|> it's", "a  <|endoftext|>b<|endoftext|><|endoftext|>  c <|endoftext|",
         "\u3000<|endoftext|>\u3000 x",
         "\n", "\r\n a", "한국어 텍스트 😀😀 done", "word " * 2000, "x" * 5000, "tail   "]


def reference_ids(text):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_library():
    ids, bounds = word_bpe(tokenizer_file()).encode(pa.array(TEXTS))
    for k, text in enumerate(TEXTS):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == reference_ids(text)


def test_packing_keeps_every_token(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a", "y"), (3, " x", "x")],
                                 "doc_id long, text string, length string")
    rows = pack_documents(docs, tokenizer_file(), with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        own = own[:1] if i == 3 else own  # that row is repeated
        want = [*reference_ids(text), 2]
        assert [x for r in own for x in r.ids] == want
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) == -(-sum(r.length for r in rows) // 1024)
    assert pack_documents(docs.limit(0), tokenizer_file()).collect() == []


def test_local_search_saves_bins():
    rng = random.Random(1)
    sizes = np.array([rng.randrange(250, 520) for _ in range(3000)])
    first = best_fit(sizes, 1024)
    before = len(first)
    bins = empty_bins(first, sizes, 1024)
    assert sorted(p for b in bins for p in b) == list(range(3000))
    assert max(sizes[b].sum() for b in bins) <= 1024
    assert len(bins) < before


def test_line_tokens_add_up(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for rule in ("first", "middle", "last"):
        rows = attribute_tokens(docs, tokenizer_file(), rule=rule).collect()
        for i, text in enumerate(TEXTS):
            own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
            assert sum(r.n_tokens for r in own) == len(reference_ids(text))
            assert [(text or "")[r.start:r.stop] for r in own] == (text or "").splitlines(True) \
                or "\r" in text


def test_crossing_token_follows_rule(spark):
    # " there" is one token; the sections meet inside it.
    docs = spark.createDataFrame([(1, "hello there", [(0, 7), (7, 99)])],
                                 "doc_id long, text string, parts array<struct<start: int, stop: int>>")
    counts = {rule: [r.n_tokens for r in attribute_tokens(docs, tokenizer_file(), "parts", rule).collect()]
              for rule in ("first", "middle", "last")}
    assert counts == {"first": [2, 0], "middle": [1, 1], "last": [1, 1]}
