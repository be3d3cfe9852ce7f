"""Results do not depend on how the input is split into files and partitions."""

from __future__ import annotations

import pytest

from bazaarflow.plans import churn, fetch, health, logs, sales, users
from bazaarflow.session import run_dir
from tests.test_streaming import _same

TABLES = ["shop_orders", "access_log", "fetch_log", "user_pages", "category_codes", "subscribers"]


@pytest.fixture(scope="module")
def resplit(spark, odd):
    """The odd tables rewritten as several files each, rows shuffled."""
    base = run_dir(spark, "test-resplit")
    for t in TABLES:
        df = spark.read.parquet(f"{odd}/{t}.parquet")
        df.repartition(5).write.parquet(f"{base}/{t}.parquet")
    return base


@pytest.mark.parametrize("job", [
    sales.sales_clean_full, sales.sales_pivot, sales.sales_iqr_fences, sales.category_group_summary,
    health.daily_zscore, health.best_worst_mover, logs.log_report, fetch.fetch_summary,
    users.user_validation_errors, churn.charge_box_stats, churn.chi_square_test,
], ids=lambda f: f.__name__)
def test_same_result_whatever_the_split(spark, odd, resplit, job):
    _same(job(spark, resplit), job(spark, odd))


def test_split_counts_whatever_the_split(spark, odd, resplit):
    def per_label(folder):
        rows = churn.split_subscribers(spark, folder).collect()
        return sorted((r.churn, r.split, 1) for r in rows)
    a, b = per_label(odd), per_label(resplit)
    assert sorted(set((c, s, a.count((c, s, 1))) for c, s, _ in a)) == \
        sorted(set((c, s, b.count((c, s, 1))) for c, s, _ in b))
