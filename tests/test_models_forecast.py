"""Churn model choice, its drivers, and the sales forecast on held-out days."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel

from bazaarflow.plans import churn, churn_models, forecast, sales
from bazaarflow.session import run_dir
from tests.conftest import table_dir

SERIES = "order_date date, category string, sales double"


def test_models_are_compared_on_the_same_rows_and_the_best_is_saved(spark, sf001, monkeypatch):
    monkeypatch.setitem(churn_models.FOREST, "numTrees", 20)
    path = run_dir(spark, "test-best-model")
    rows = churn_models.churn_model_comparison(spark, sf001, path).collect()
    assert sorted(r.model for r in rows) == ["gradient_boosting", "logistic_regression", "random_forest"]
    best, = [r for r in rows if r.is_best]
    assert best.roc_auc == max(r.roc_auc for r in rows) and min(r.roc_auc for r in rows) > 0.6
    for r in rows:
        assert r.true_positives + r.false_negatives == r.n_churned
        assert r.n_test == r.n_churned + r.false_positives + r.true_negatives
        assert r.precision == pytest.approx(r.true_positives / (r.true_positives + r.false_positives))
    test = churn.split_rows(spark, sf001).where("split = 'test'")
    again = churn.roc_auc(churn.score(PipelineModel.load(path), test)).first()
    assert (again.n_test, again.roc_auc) == (best.n_test, pytest.approx(best.roc_auc))


def test_shuffling_moves_only_one_feature(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/subscribers.parquet").limit(500).cache()
    copies = churn_models.with_shuffled(rows, churn_models.FEATURES).collect()
    plain = {r.customer_id: r for r in rows.collect()}
    assert Counter(r.shuffled for r in copies) == {x: 500 for x in [None, *churn_models.FEATURES]}
    for x in churn_models.FEATURES:
        assert Counter(r[x] for r in copies if r.shuffled == x) == Counter(r[x] for r in plain.values())
    assert all(r[x] == plain[r.customer_id][x] for r in copies for x in churn_models.FEATURES if r.shuffled != x)
    assert sum(r.monthly_charges != plain[r.customer_id].monthly_charges
               for r in copies if r.shuffled == "monthly_charges") > 450


def test_drivers_rank_every_feature(spark, sf001, monkeypatch):
    monkeypatch.setitem(churn.FOREST, "numTrees", 20)
    rows = churn_models.churn_drivers(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(churn_models.FEATURES)
    assert [r.rank for r in sorted(rows, key=lambda r: (-r.auc_drop, r.feature))] == list(range(1, 9))


def test_forecast_recovers_trend_and_weekdays(spark):
    start, weekend = date(2025, 1, 1), {5: 1.5, 6: 1.5}
    value = lambda d: (1000 + 5 * (d - start).days) * weekend.get(d.weekday(), 1.0)
    days = [start + timedelta(k) for k in range(150)]
    rows = [(d, "A", value(d) * (4 if k in (30, 77) else 1)) for k, d in enumerate(days)]
    rows += [(days[-1], "new", 10.0), (None, "A", 5.0), (days[3], None, 5.0)]
    found = forecast.forecast(spark.createDataFrame(rows, SERIES)).collect()
    assert Counter(r.category for r in found) == {"A": 30, "new": 30}
    for r in found:
        if r.category == "A":
            assert r.expected_sales == pytest.approx(value(r.order_date), rel=0.1)
        assert r.low_sales <= r.expected_sales <= r.high_sales
    assert min(r.order_date for r in found) == days[-1] + timedelta(1)


def test_forecast_beats_the_mean_on_held_out_days(spark):
    days = forecast.category_days(sales.sales_clean_full(spark, table_dir("sf0.1"))).toPandas().dropna()
    cut = days.order_date.max() - timedelta(30)
    known, later = days[days.order_date <= cut], days[days.order_date > cut]
    found = forecast.forecast(spark.createDataFrame(known, SERIES)).toPandas().merge(later, on=["order_date", "category"])
    assert len(found) == len(later)
    mean = found.category.map(known.groupby("category").sales.mean())
    assert (found.expected_sales - found.sales).abs().sum() < 0.9 * (mean - found.sales).abs().sum()


def test_forecast_of_no_orders_is_empty(spark):
    facts = spark.createDataFrame([], SERIES)
    assert forecast.forecast(facts).count() == 0
