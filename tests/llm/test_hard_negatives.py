"""Hard negatives against a plain comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import bazaarflow.llm.hard_negatives as hard_negatives_module
from bazaarflow.llm.hard_negatives import Remainders, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, anchor string"


def plain(rows, scale=256, every=10):
    whole = {i: (label, [math.floor(scale * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and None not in v and all(map(math.isfinite, v))}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    result = []
    for a in (i for i in whole if i % every == 0):
        ranked = sorted((-score(a, b), b) for b in whole)
        for high, p in [(-s, b) for s, b in ranked if b != a and whole[b][0] == whole[a][0]][:5]:
            fits = [(-s, b) for s, b in ranked if whole[b][0] != whole[a][0] and 80 * high <= -100 * s <= 100 * high]
            result += [(a, p, k, b, high, s) for k, (s, b) in enumerate(fits[:5], 1)]
    return sorted(result)


def made_up_vectors(size=300):
    """Random vectors, many of them equal, and rows that take no part."""
    rng = random.Random(5)
    common = [rng.uniform(-1, 1) for _ in range(8)]
    rows = [(i, rng.randrange(3), common if i % 3 == 0 else [x + rng.gauss(0, 0.3) for x in common]) for i in range(size)]
    odd = [(1000, None, common), (1010, 1, None), (1020, 1, [None, 1.0]), (1030, 2, [float("nan")] * 8), (None, 1, common),
           (1040, 1, [float("inf")] * 8), (1050, 1, []), (1060, 0, [0.5, 2.0]), (1070, 2, [3e6, -2e6, 1e5])]
    return rows + odd


@pytest.mark.parametrize("sent", [3_000_000, 100])
def test_equals_plain_comparison(spark, monkeypatch, sent):
    monkeypatch.setattr(hard_negatives_module, "SENT", sent)
    monkeypatch.setattr(hard_negatives_module, "SCORES", 500)
    rows = made_up_vectors(300 if sent > 100 else 50)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:20]], SCHEMA)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == plain(rows)


def test_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "", ""), (10, 1, [1.0], "", "")], SCHEMA)
    assert hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives(table, F.col("vec_id") == 10).collect() == []
    assert hard_negatives(table.limit(0), F.col("vec_id") == 10).collect() == []


@pytest.mark.parametrize("width, size", [(1, 10 ** 9), (64, 2000), (64, 10 ** 8), (1000, 300), (20_000, 9)])
def test_scores_are_exact(width, size):
    numbers = np.random.default_rng(1).integers(-size, size, (2, 20, width))
    numbers[0, 0] = numbers[1, 0] = size
    numbers[1, 1] = -size
    exact = Remainders(width, float(width) * size * size)
    got = exact.scores(*(exact.reduce(x.astype(float)) for x in numbers))
    want = numbers[0].astype(object) @ numbers[1].astype(object).T
    assert (got == want).all()
