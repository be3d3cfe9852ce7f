"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bazaarflow.plans import churn, events, fetch, health, logs, sales
from bazaarflow.plans import sales_sql as S
from tests.conftest import assert_same_rows

CASES = [
    (events.event_summary, events.EVENT_SUMMARY_SQL.format(events="shop_events")),
    (logs.log_error_rate, logs.LOG_ERROR_RATE_SQL),
    (logs.log_by_status, logs.REQUESTS_BY_STATUS_SQL),
    (logs.log_by_path, logs.REQUESTS_BY_PATH_SQL),
    (logs.log_by_hour, logs.REQUESTS_BY_HOUR_SQL),
    (logs.log_by_ip, logs.REQUESTS_BY_IP_SQL),
    (logs.top_ips, logs.TOP_IPS_SQL),
    (logs.log_report, logs.LOG_REPORT_SQL),
    (logs.log_errors_by_hour, logs.LOG_ERRORS_BY_HOUR_SQL),
    (sales.monthly_sales, S.MONTHLY_SALES_SQL),
    (fetch.fetch_outcomes, fetch.FETCH_OUTCOMES_SQL),
    (fetch.fetch_summary, fetch.FETCH_SUMMARY_SQL),
    (fetch.fetch_troubled_products, fetch.FETCH_TROUBLED_PRODUCTS_SQL),
    (churn.churn_overall, churn.CHURN_OVERALL_SQL),
    (churn.churn_by_contract, churn.CHURN_BY_CONTRACT_SQL),
    (churn.churn_by_gender, churn.CHURN_BY_GENDER_SQL),
    (churn.contract_churn_crosstab, churn.CONTRACT_CHURN_CROSSTAB_SQL),
    (churn.charge_box_stats, churn.CHARGE_BOX_STATS_SQL),
    (sales.sales_typed, S.SALES_TYPED_SQL),
    (sales.sales_clean_light, S.SALES_CLEAN_LIGHT_SQL),
    (sales.sales_clean_strict, S.SALES_CLEAN_STRICT_SQL),
    (sales.sales_clean_full, S.SALES_CLEAN_FULL_SQL),
    (sales.region_value_counts, S.REGION_VALUE_COUNTS_SQL),
    (sales.profile_nulls, S.PROFILE_NULLS_SQL),
    (sales.profile_numeric, S.PROFILE_NUMERIC_SQL),
    (sales.profile_checks, S.PROFILE_CHECKS_SQL),
    (sales.profile_before_after, S.PROFILE_BEFORE_AFTER_SQL),
    (sales.category_price_median, S.CATEGORY_PRICE_MEDIAN_SQL),
    (sales.sales_iqr_fences, S.SALES_IQR_FENCES_SQL),
    (sales.winsorize_changed_rows, S.WINSORIZE_CHANGED_ROWS_SQL),
    (sales.region_category_summary, S.REGION_CATEGORY_SUMMARY_SQL),
    (sales.sales_pivot, S.SALES_PIVOT_SQL),
    (sales.sales_by_region_and_category, S.SALES_BY_REGION_AND_CATEGORY_SQL),
    (sales.category_group_summary, S.CATEGORY_GROUP_SUMMARY_SQL),
    (sales.category_lookup_match, S.CATEGORY_LOOKUP_MATCH_SQL),
    (sales.category_sales, S.CATEGORY_SALES_SQL),
    (sales.sales_kpis, S.SALES_KPIS_SQL),
    (sales.top_regions, S.TOP_REGIONS_SQL),
    (health.daily_sales, S.DAILY_SALES_SQL),
    (health.daily_zscore, S.DAILY_ZSCORE_SQL),
    (health.daily_anomalies, S.DAILY_ANOMALIES_SQL),
    (health.trend_series, S.TREND_SERIES_SQL),
    (health.period_change, S.PERIOD_CHANGE_SQL),
    (health.period_change_by_category, S.PERIOD_CHANGE_BY_CATEGORY_SQL),
    (health.period_change_by_region, S.PERIOD_CHANGE_BY_REGION_SQL),
    (health.best_worst_mover, S.BEST_WORST_MOVER_SQL),
    (health.health_status, S.HEALTH_STATUS_SQL),
    (health.discount_effect, S.DISCOUNT_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)
