"""Churn study: split laws, exact AUC, test statistics and the saved model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from bazaarflow.plans import churn
from bazaarflow.session import run_dir


def test_quotas_use_largest_remainder(spark):
    rows = [(f"S{i}", 0) for i in range(7)] + [(f"T{i}", 1) for i in range(8)]
    subs = spark.createDataFrame(rows, "customer_id string, churn int")
    q = {r.churn: r.quota for r in churn.test_quotas(subs).collect()}
    # ceil(0.2 * 15) = 3; floors 1 and 1; the larger remainder (1.6) gets the extra row.
    assert q == {0: 1, 1: 2}


def test_split_laws(spark, sf001):
    subs = spark.read.parquet(f"{sf001}/subscribers.parquet")
    split = churn.stratified_split(subs, buckets=16).select("customer_id", "churn", "split")
    rows = split.collect()
    assert len(rows) == subs.count() == len({r.customer_id for r in rows})
    want = {r.churn: r.quota for r in churn.test_quotas(subs).collect()}
    got = {}
    for r in rows:
        got[r.churn] = got.get(r.churn, 0) + (r.split == "test")
    assert got == want
    again = {r.customer_id: r.split for r in churn.stratified_split(subs, buckets=16).collect()}
    assert again == {r.customer_id: r.split for r in rows}
    other = {r.customer_id: r.split for r in churn.stratified_split(subs, seed=7, buckets=16).collect()}
    assert other != again


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(3)
    # Made-up scores with many ties and both extremes.
    scores = [float(x) for x in np.round(rng.random(400), 2)] + [0.0, 1.0, 1.0, 0.5]
    labels = [int(x) for x in rng.integers(0, 2, len(scores))]
    df = spark.createDataFrame(list(zip(scores, labels)), "probability double, churn int")
    for buckets in (1, 7, 4096):
        got = churn.roc_auc(df, buckets=buckets).first()
        assert got.roc_auc == pytest.approx(_brute_auc(scores, labels), rel=1e-12)
        assert got.n_test == len(scores) and got.n_positive == sum(labels)


def test_welch_matches_formula(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/subscribers.parquet").select("churn", "monthly_charges").toPandas()
    pdf = pdf.dropna()
    a = pdf[pdf.churn == 1].monthly_charges.to_numpy()
    b = pdf[pdf.churn == 0].monthly_charges.to_numpy()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    got = churn.welch_ttest(spark, sf001).first()
    assert got.t_statistic == pytest.approx(t, rel=1e-9)
    assert got.degrees_of_freedom == pytest.approx(dof, rel=1e-9)
    assert 0 < got.p_value < 1e-3


def test_chi_square_matches_formula_and_yates(spark, sf001):
    table = churn.contract_churn_crosstab(spark, sf001).toPandas()
    obs = table.pivot(index="contract", columns="churn", values="customers").to_numpy(float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    got = churn.chi_square_test(spark, sf001).first()
    assert got.chi2_statistic == pytest.approx(((obs - exp) ** 2 / exp).sum(), rel=1e-9)
    assert got.degrees_of_freedom == 2
    assert got.p_value == pytest.approx(math.exp(-got.chi2_statistic / 2), rel=1e-6)
    # A made-up 2 x 2 table: one degree of freedom, so |O - E| shrinks by 0.5.
    cells = spark.createDataFrame([("m", 0, 10), ("m", 1, 20), ("a", 0, 30), ("a", 1, 5)],
                                  "contract string, churn int, customers bigint")
    o = np.array([[10, 20], [30, 5]], float)
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    yates = ((np.maximum(abs(o - e) - 0.5, 0)) ** 2 / e).sum()
    row = churn.chi_square(cells).first()
    assert row.degrees_of_freedom == 1 and row.chi2_statistic == pytest.approx(yates, rel=1e-12)
    assert row.p_value == pytest.approx(math.erfc(math.sqrt(yates / 2)), rel=1e-9)


def test_model_reloads_and_ignores_unseen_values(spark, sf001):
    split = churn.stratified_split(spark.read.parquet(f"{sf001}/subscribers.parquet"))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = churn.train_model(train)
    path = run_dir(spark, "test-model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = {r.customer_id: r.probability for r in churn.score(model, test).collect()}
    b = {r.customer_id: r.probability for r in churn.score(again, test).collect()}
    assert a == b and all(0.0 <= p <= 1.0 for p in a.values())
    auc = churn.roc_auc(churn.score(model, test)).first().roc_auc
    assert 0.6 <= auc <= 1.0
    # Made-up subscriber with category values never seen in training.
    odd_row = test.limit(1).withColumns({"contract": F.lit("weekly"), "gender": F.lit("X"),
                                         "payment_method": F.lit("barter")})
    feats = PipelineModel(model.stages[:-1]).transform(odd_row).select(
        vector_to_array("features").alias("f")).first().f
    assert all(v == 0.0 for v in feats[len(churn.NUMERIC_FEATURES):])


def test_training_partitions_depend_on_rows_alone(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/subscribers.parquet")
    dealt = [churn.spread(rows.repartition(n)).rdd.glom().map(len).collect() for n in (3, 7)]
    assert dealt[0] == dealt[1] and len(dealt[0]) == churn.FOREST_PARTITIONS


def test_scoring_spreads_rows_by_their_number(spark, sf001, monkeypatch):
    monkeypatch.setitem(churn.FOREST, "numTrees", 3)
    monkeypatch.setattr(churn, "SCORED_ROWS_PER_TASK", 100)
    subs = spark.read.parquet(f"{sf001}/subscribers.parquet").coalesce(1)
    model = churn.train_model(subs)
    scored = churn.score(model, subs)
    assert scored.rdd.getNumPartitions() >= subs.count() // 100
    plain = {r.customer_id: r.probability[1] for r in model.transform(subs).collect()}
    assert {r.customer_id: r.probability for r in scored.collect()} == plain
