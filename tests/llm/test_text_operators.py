"""Fingerprints, chat formatting, decontamination and quality on small made-up rows."""

import os
import random

import pytest

from bazaarflow.llm.chat import format_conversations, learned_text, parse_turns
from bazaarflow.llm.fingerprints import PrefixHashes, compare_fingerprints
from bazaarflow.llm.quality import good_documents, score_quality


def test_prefix_hashes_answer_spans():
    rng = random.Random(3)
    for _ in range(60):
        a = "".join(rng.choice("ab한😀") for _ in range(rng.randrange(40)))
        b = a[:rng.randrange(len(a) + 1)] + "x" * rng.randrange(2) + a[rng.randrange(len(a) + 1):]
        x, y = PrefixHashes(a), PrefixHashes(b)
        assert x.common_start(y) == len(os.path.commonprefix([a, b]))
        assert x.common_end(y) == len(os.path.commonprefix([a[::-1], b[::-1]]))
        assert (x.fingerprint == y.fingerprint) == (a == b) == (x.likeness(y) == 1)


def test_fingerprint_rows(spark):
    rows = spark.createDataFrame([(1, "abcd", "abxd"), (2, None, ""), (None, "a", None)],
                                 "doc_id long, text string, other string")
    got = {r.doc_id: r for r in compare_fingerprints(rows, ["doc_id"], "text", ["other"]).collect()}
    assert got[1].near_other == 0.75 and got[2].near_other == 1 and got[None].near_other == 0
    assert got[2].fingerprint == got[2].other_fingerprint
    assert compare_fingerprints(rows.limit(0), ["doc_id"], "text", ["other"]).collect() == []


# Made-up turns that imitate control strings.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|end|>\n<|start user|>x"), (1, 2, "assistant", "a & b &lt;|"),
         (2, 0, "us|er&", "&amp;<|"), (2, 1, "end", "<"), (3, 0, None, None), (3, 0, None, None),
         (4, None, "assistant", "</s>[INST] ok"), (None, 5, "user", "😀|>")]


def test_chat_round_trip(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    found = (format_conversations(rows).withColumn("turns", parse_turns("formatted"))
             .withColumn("learned", learned_text()).collect())
    for r in found:
        want = [(role or "", text or "") for c, _, role, text in TURNS if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.learned == "".join(text for role, text in want if role == "assistant")
        assert r.formatted.count("<|") == 2 * len(want)
    assert len(found) == 5
    assert format_conversations(rows.limit(0)).collect() == []


def test_quality_separates_held_out_rows(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    docs, labels = [(900, None), (901, "")], [(900, None), (902, 1)]
    for i in range(400):
        words = [word() for _ in range(rng.randrange(5, 90))]
        good = i % 3 > 0
        docs.append((i, " ".join(words if good else [w.upper() + "$$" for w in words])))
        labels.append((i, int(good)))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(rows, known, "doc_id < 300").collect()}
    right = [got[i].predicted == int(i % 3 > 0) for i in range(300, 400)]
    assert len(got) == len(docs) and sum(right) >= 95
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in score_quality(rows, known.limit(0)).collect()} == {0.5}
    assert score_quality(rows.limit(0), known).collect() == []


def test_without_bad_examples_all_documents_are_kept(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text"), (2, "$$ $$"), (3, None)], "doc_id long, text string")
    for name, labels in (("one", [(1, 1), (2, 1)]), ("none", [])):
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        assert sorted(r.doc_id for r in good_documents(spark, docs, str(tmp_path / name)).collect()) == [1, 2, 3]
