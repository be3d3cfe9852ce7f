"""Language-model scores against plain counting."""

import math
import random
import re
from collections import Counter

import pytest

import bazaarflow.llm.language_model as language_model
from bazaarflow.llm.language_model import interpolated_scores


def made_up_documents():
    """Random word chains: each word mostly determines the next."""
    rng = random.Random(2)
    follow = {w: rng.sample(range(60), 3) for w in range(60)}
    docs = []
    for i in range(300):
        w, words = rng.randrange(60), []
        for _ in range(rng.randrange(40)):
            words.append(f"W{w}")
            w = rng.choice(follow[w]) if rng.random() < 0.9 else rng.randrange(60)
        docs.append((i, " ".join(words)))
    return docs + [(300, None), (301, "never seen words"), (302, "")]


def plain_scores(split, taught):
    """Mixed scores by plain counting, with every held-out token its own case of the mixture."""
    pairs = lambda words: list(zip(["\n", *words], words))
    bucket = lambda n: math.frexp(n)[1]
    ones, twos = {i: Counter(ws) for i, ws in split.items()}, {i: Counter(pairs(ws)) for i, ws in split.items()}
    one, two = Counter(), Counter()
    for i in taught:
        one.update(ones[i])
        two.update(twos[i])
    n, even = sum(one.values()), 1 / (len(one) + 1)
    cases = {}
    for i in taught:
        for a, b in pairs(split[i]):
            before = one[a] - ones[i][a]
            cases.setdefault(bucket(before), []).append(
                ((two[a, b] - twos[i][a, b]) / before if before else 0, (one[b] - ones[i][b]) / (n - len(split[i])), even))
    weights = {}
    for k, own in cases.items():
        w = [1 / 3] * 3
        for _ in range(language_model.EM_TURNS):
            share = [1e-3] * 3
            for p in own:
                mixed = [x * y for x, y in zip(w, p)]
                share = [s + m / sum(mixed) for s, m in zip(share, mixed)]
            w = [s / sum(share) for s in share]
        weights[k] = w
    scores = {}
    for i, words in split.items():
        scores[i] = sum(math.log10(sum(w * p for w, p in zip(
            weights.get(bucket(one[a]), [1 / 3] * 3), (two[a, b] / one[a] if one[a] else 0, one[b] / n, even))))
            for a, b in pairs(words))
    return scores


@pytest.mark.parametrize("range_tokens,fanout,small_blocks", [(2_000_000, 256, False), (500, 256, True), (100, 4, True)])
def test_counts_base_and_mixed_scores(spark, monkeypatch, range_tokens, fanout, small_blocks):
    monkeypatch.setattr(language_model, "RANGE_TOKENS", range_tokens)
    monkeypatch.setattr(language_model, "FANOUT", fanout)
    if small_blocks:
        monkeypatch.setattr(language_model, "text_slices", lambda batches: (
            b.slice(k, 10) for b in batches for k in range(0, b.num_rows, 10)))
    docs = made_up_documents()
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, block string")
    got = {r.doc_id: r for r in interpolated_scores(rows, "doc_id % 10 <> 0 AND doc_id < 300").collect()}
    split = {i: [*re.findall(r"\S+", (t or "").lower()), "\n"] for i, t in docs}
    seen = Counter(w for i, ws in split.items() if i % 10 and i < 300 for w in ws)
    n, v = sum(seen.values()), len(seen)
    assert len(got) == len(docs)
    for i, words in split.items():
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert got[i].n_tokens == len(words) and got[i].train_tokens == n
        assert got[i].n_known == sum(seen[w] > 0 for w in words)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert math.isfinite(got[i].score)
    mixed = plain_scores(split, [i for i in split if i % 10 and i < 300])
    assert all(math.isclose(got[i].score, mixed[i], rel_tol=0.02) for i in split)
    held_out = [i for i in range(0, 300, 10)]
    assert (sum(got[i].score for i in held_out) > 0.75 * sum(got[i].base_score for i in held_out))


def test_familiar_order_scores_higher(spark):
    docs = [(i, "one two three four") for i in range(40)] + [(40, "two one"), (41, "one two")]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in interpolated_scores(rows, "doc_id < 40").collect()}
    assert got[41].score > got[40].score + 1
    assert math.isclose(got[41].base_score, got[40].base_score)


def test_no_training_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in interpolated_scores(rows, "false").collect()} \
        == {1: (3, 0), 2: (1, 0)}
    assert interpolated_scores(rows.limit(0), "true").collect() == []
