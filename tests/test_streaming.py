"""Streams equal their batch jobs after a stop and restart, whatever the batch split."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from bazaarflow.plans import events, fetch, logs, products, running, sales
from bazaarflow.session import local_path, run_dir
from bazaarflow.streaming import jobs
from bazaarflow.streaming.sinks import KeyedTable
from tests.conftest import _norm, _sort_key, assert_same_rows, rows_equal


def _rows(df):
    cols = sorted(df.columns)
    out = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    return sorted(out, key=_sort_key)


def _same(a, b):
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert rows_equal(x, y, rel=1e-9), (x, y)


def _landing_parts(spark, table_path, parts, base):
    """Write the table as ``parts`` files and return the landing folder and file list."""
    staged = f"{base}/staged"
    spark.read.parquet(table_path).repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(local_path(staged)) if f.endswith(".parquet"))
    landing = f"{base}/landing"
    os.makedirs(local_path(landing), exist_ok=True)
    return staged, landing, files


def _land(staged, landing, names):
    for name in names:
        shutil.copy(os.path.join(local_path(staged), name), os.path.join(local_path(landing), name))


@pytest.mark.parametrize("kind", ["events", "logs", "fetch", "products"])
def test_stream_counts_survive_restart(spark, odd, kind):
    base = run_dir(spark, f"test-stream-{kind}")
    table = {"events": "shop_events", "logs": "access_log", "fetch": "fetch_log",
             "products": "product_records"}[kind]
    staged, landing, files = _landing_parts(spark, f"{odd}/{table}.parquet", 4, base)
    run = {"events": jobs.run_event_summary_stream, "logs": jobs.run_log_count_stream,
           "fetch": jobs.run_fetch_outcome_stream, "products": jobs.run_catalogue_stream}[kind]
    work = f"{base}/work"
    _land(staged, landing, files[:2])
    run(spark, landing, work, max_files_per_trigger=1)
    _land(staged, landing, files[2:])
    got = run(spark, landing, work, max_files_per_trigger=1)
    again = run(spark, landing, work, max_files_per_trigger=1)
    full = spark.read.parquet(f"{odd}/{table}.parquet")
    want = {"events": events.summarize_events, "logs": logs.dimension_counts,
            "fetch": fetch.outcomes, "products": products.newest_products}[kind](full)
    if kind == "logs":
        want = logs.with_headline_rows(want)
    _same(got, want)
    _same(again, want)


def test_report_refresh_final_snapshot_equals_batch(spark, sf001):
    base = run_dir(spark, "test-stream-report")
    staged, landing, files = _landing_parts(spark, f"{sf001}/shop_orders.parquet", 3, base)
    work = f"{base}/work"
    _land(staged, landing, files[:1])
    first = jobs.run_report_refresh_stream(spark, landing, work, max_files_per_trigger=1)
    part = spark.read.parquet(f"{local_path(landing)}")
    _same(first, sales.report_table(sales.sales_facts(sales.clean_light(part))))
    _land(staged, landing, files[1:])
    got = jobs.run_report_refresh_stream(spark, landing, work, max_files_per_trigger=1)
    full = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    _same(got, sales.report_table(sales.sales_facts(sales.clean_light(full))))
    batches = {r.batch_id for r in spark.read.parquet(f"{work}/snapshots").select("batch_id").collect()}
    assert batches == {0, 1, 2}


@pytest.mark.parametrize("kind", ["orders", "hours"])
def test_live_reports_equal_reference_after_restart(spark, odd, kind):
    table, run, sql = {"orders": ("shop_orders", jobs.run_live_sales_stream, running.LIVE_SALES_SQL),
                       "hours": ("shop_events", jobs.run_hourly_sales_stream, running.HOURLY_SALES_SQL)}[kind]
    base = run_dir(spark, f"test-live-{kind}")
    staged, landing, files = _landing_parts(spark, f"{odd}/{table}.parquet", 3, base)
    _land(staged, landing, files[:2])
    run(spark, landing, f"{base}/work", max_files_per_trigger=1)
    _land(staged, landing, files[2:])
    assert_same_rows(run(spark, landing, f"{base}/work"), sql, odd)
    if kind == "orders":
        stored = KeyedTable(f"{base}/work/report", ["section", "key"], run(spark, landing, f"{base}/work").schema)
        assert_same_rows(stored.read(spark), sql, odd)
    else:
        first = spark.read.parquet(f"{base}/work/hours/changes/0").groupBy("hour_start").agg(
            *(F.min_by(c, "batch_id").alias(c) for c in ("purchases", "refunds", "net_amount")))
        corrections = spark.read.parquet(f"{base}/work/corrections")
        assert corrections.count() > 0
        total = first.unionByName(corrections.drop("batch_id")).groupBy("hour_start").agg(
            *(F.sum(c).alias(c) for c in ("purchases", "refunds", "net_amount")))
        assert_same_rows(total, sql, odd)


def test_folded_table_survives_a_stop_at_any_step(spark, monkeypatch):
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v long")
    table = KeyedTable(run_dir(spark, "test-folded"), ["k"], rows(("a", 1)).schema, fold_after=2)
    now = lambda **when: {r.k: r.v for r in table.read(spark, **when).collect()}
    assert now() == {}
    table.write(rows(("a", 1), (None, 1)), 0)
    with monkeypatch.context() as stopped:  # after the changes, before the base
        stopped.setattr(KeyedTable, "read", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.write(rows(("b", 2)), 1)
    assert now() == {"a": 1, None: 1, "b": 2}
    for _ in range(2):  # the batch is replayed, once after its base was listed
        table.write(rows(("b", 2)), 1)
        assert now() == {"a": 1, None: 1, "b": 2} and now(before=1) == {"a": 1, None: 1}
    table.write(rows(("a", 3)), 2)
    assert now() == {"a": 3, None: 1, "b": 2} and now(before=2)["a"] == 1
    table.write(rows(("c", 4)), 3)
    assert now() == {"a": 3, None: 1, "b": 2, "c": 4}


def test_table_stream_entry_points(spark, sf001):
    got = jobs.stream_event_summary(spark, sf001)
    _same(got, events.event_summary(spark, sf001))
