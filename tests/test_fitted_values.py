"""Sketch quantiles within their rank error; features fitted on training rows only."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from bazaarflow.plans import churn, sales


def _near_rank(values, found, share, error):
    """Whether `found` is one of the sorted values with a rank close enough to `share`."""
    low, high = bisect_left(values, found), bisect_right(values, found)
    slack = error * len(values) + 1
    return low < high and low - slack <= share * len(values) <= high + slack


def test_sketch_medians_lie_within_their_rank_error(spark, sf001):
    prices = sales.sales_typed(spark, sf001).where("unit_price > 0").toPandas()
    found = sales.approx_category_median(spark, sf001).where("category IS NOT NULL").collect()
    assert len(found) == prices.category.nunique()
    for row in found:
        values = sorted(prices[prices.category == row.category].unit_price)
        assert row["count"] == len(values)
        assert _near_rank(values, row.median_unit_price, 0.5, 0.01)


def test_sketch_quartiles_lie_within_their_rank_error(spark, sf001):
    typed = sales.sales_typed(spark, sf001).toPandas()
    for row in sales.approx_profile_numeric(spark, sf001).collect():
        values = sorted(typed[row.column_name].dropna())
        for share, found in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _near_rank(values, found, share, 0.001)


def test_sketch_fences_follow_from_quartiles_of_filled_orders(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    filled = sales.impute_full(orders, sales.full_statistics(orders)).toPandas()
    for row in sales.approx_iqr_fences(spark, sf001).collect():
        values = sorted(filled[row.column_name].dropna().astype(float))
        assert _near_rank(values, row.q1, 0.25, 0.001) and _near_rank(values, row.q3, 0.75, 0.001)
        assert row.lower_fence == pytest.approx(row.q1 - 1.5 * (row.q3 - row.q1))
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        assert row.outlier_count == sum(v < row.lower_fence or v > row.upper_fence for v in values)


def test_features_use_statistics_of_training_rows(spark, sf001):
    rows = churn.churn_features(spark, sf001).toPandas().set_index("customer_id")
    raw = spark.read.parquet(f"{sf001}/subscribers.parquet").toPandas().set_index("customer_id").loc[rows.index]
    train = rows.split == "train"
    features = np.stack(rows.features)
    for k, name in enumerate(churn.NUMERIC_FEATURES):
        values = raw[name].astype(float)
        values = values.fillna(values[train].median())
        expected = (values - values[train].mean()) / values[train].std(ddof=0)
        assert np.allclose(features[:, k], expected)
    encoded = features[:, len(churn.NUMERIC_FEATURES):]
    method = raw.payment_method
    usual = method[train].mode()[0]
    same = ["gender", "contract"]
    for at in np.flatnonzero(method.isna()):
        twin = np.flatnonzero((method == usual) & (raw[same] == raw[same].iloc[at]).all(axis=1))
        if len(twin):
            assert (encoded[at] == encoded[twin[0]]).all()
