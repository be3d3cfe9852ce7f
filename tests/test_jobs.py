"""Whole jobs over table folders: what they return and what they write."""

from __future__ import annotations

import json
import os

from bazaarflow.plans import churn, products, sales, users
from bazaarflow.session import local_path, run_dir, shared_dir, temporary_tables


def test_required_columns_job_names_missing(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").drop("region", "discount")
    orders.withColumn("extra", orders.order_id).write.parquet(str(tmp_path / "shop_orders.parquet"))
    got = [r.missing_column for r in sales.sales_required_columns(spark, str(tmp_path)).collect()]
    assert got == ["discount", "region"]
    assert sales.sales_required_columns(spark, sf001).count() == 0


def test_validate_users_writes_typed_users_and_quarantine(spark, odd):
    out = run_dir(spark, "test-users")
    valid = users.validate_users(spark, odd, out)
    counts = spark.read.parquet(f"{out}/counts").first()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert valid.count() == counts.valid_records
    assert quarantine.count() == counts.invalid_records
    assert counts.valid_records + counts.invalid_records == counts.total_records
    assert dict(valid.dtypes) == {"page_id": "bigint", "position": "int", "id": "bigint",
                                  "username": "string", "email": "string", "age": "bigint",
                                  "is_active": "boolean", "signup_date": "date", "country": "string",
                                  "tier": "string", "score": "double", "tags": "array<string>"}
    keys = {(r.page_id, r.position) for r in valid.select("page_id", "position").collect()}
    bad = {(r.page_id, r.position) for r in quarantine.select("page_id", "position").collect()}
    assert not keys & bad


def test_product_etl_returns_what_it_wrote(spark, sf001):
    out = run_dir(spark, "test-etl")
    valid = products.product_etl(spark, sf001, out)
    rejects = products.product_rejects(spark, sf001)
    total = spark.read.parquet(f"{sf001}/product_records.parquet").count()
    assert valid.count() + rejects.count() == total
    assert valid.columns == products.VALID_COLUMNS


def test_churn_study_writes_one_metrics_object(spark, sf001):
    out = run_dir(spark, "test-study")
    row = churn.churn_study(spark, sf001, out).first()
    assert row.roc_auc >= 0.6 and 0 < row.t_pvalue < 1 and 0 < row.chi2_pvalue < 1
    folder = local_path(f"{out}/metrics")
    parts = [f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".json")]
    lines = [line for p in parts for line in open(os.path.join(folder, p), encoding="utf-8") if line.strip()]
    assert len(lines) == 1
    assert set(json.loads(lines[0])) == {"t_statistic", "t_pvalue", "chi2_statistic", "chi2_pvalue",
                                         "roc_auc"}
    welch = churn.welch_ttest(spark, sf001).first()
    assert row.t_statistic == welch.t_statistic
    assert os.path.isdir(local_path(f"{out}/model"))


def test_command_line_runner_lists_and_runs_jobs(spark, sf001, tmp_path):
    from bazaarflow.__main__ import job_functions, main
    jobs = job_functions()
    assert {"event_summary", "log_report", "sales_health", "churn_study"} <= set(jobs)
    main(["event_summary", sf001, "--out", str(tmp_path / "out")])
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == spark.read.parquet(f"{sf001}/shop_events.parquet") \
        .select("event_type").distinct().count()


def test_temporary_tables_leave_nothing_behind(spark, sf001):
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(local_path(shared_dir(spark))) for f in names}
    before = files()
    with temporary_tables(spark) as folder:
        assert sales.region_category_summary(spark, sf001).count() > 0
        assert any(local_path(folder) in f for f in files())
    assert files() == before
