"""Access-log report laws and the event summary cross-check."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaarflow.plans import events, logs


def test_report_laws(spark, odd):
    rep = logs.log_report(spark, odd).collect()
    total = next(r.requests for r in rep if r.dimension == "total")
    assert total == spark.read.parquet(f"{odd}/access_log.parquet").count()
    for dim in ("status", "path", "hour"):
        assert sum(r.requests for r in rep if r.dimension == dim) == total
    by_ip = {r.ip: r.requests for r in logs.log_by_ip(spark, odd).collect()}
    top = sorted((r for r in rep if r.dimension == "top_ip"), key=lambda r: r.rank)
    assert [r.rank for r in top] == list(range(1, min(10, len(by_ip)) + 1))
    want = sorted(by_ip.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r.key, r.requests) for r in top] == want
    err = logs.log_error_rate(spark, odd).first()
    assert next(r.requests for r in rep if r.dimension == "error_5xx") == err.error_requests
    assert all(r.rank is None for r in rep if r.dimension != "top_ip")


def test_status_prefix_is_not_trimmed(spark):
    # Made-up log lines with odd status texts.
    rows = [("1.1.1.1", "2025-03-01T10:00:00", "GET", "/", s, "1", "ua")
            for s in ["500", " 503", "-", "", "502", "200 ", "OK"]]
    log = spark.createDataFrame(rows, "ip string, timestamp string, method string, path string, "
                                      "status string, bytes string, user_agent string")
    r = logs.error_rate(log).first()
    assert (r.total_requests, r.error_requests) == (7, 2)
    assert abs(r.error_rate_pct - 200 / 7) < 1e-12
    empty = logs.error_rate(log.limit(0)).first()
    assert (empty.total_requests, empty.error_rate_pct) == (0, 0.0)


def test_hour_keeps_short_and_malformed_text(spark):
    rows = [("2025-03-01T25:00:00",), ("-",), ("",), ("2025-03-01T07:59:59.5",)]
    log = spark.createDataFrame(rows, "timestamp string").withColumn("status", F.lit("200"))
    got = {r.hour for r in log.groupBy(F.substring("timestamp", 12, 2).alias("hour")).count().collect()}
    assert got == {"25", "", "07"}


def test_crosscheck_agrees_and_flags_differences(spark, odd):
    check = events.event_summary_crosscheck(spark, odd).collect()
    assert check and all(r.matches for r in check)
    assert any(r.event_type is None for r in check)
    base = events.summarize_events(spark.read.parquet(f"{odd}/shop_events.parquet"))
    off = base.withColumn("event_count", F.when(F.col("event_type") == "view", F.col("event_count") + 1)
                          .otherwise(F.col("event_count"))).filter(F.col("event_type") != "click")
    flagged = {r.event_type: r.matches for r in events.crosscheck(base, off).collect()}
    assert flagged["view"] is False and flagged["click"] is False and flagged["refund"] is True


def test_fetch_latency_quantiles_within_rank_error(spark, odd):
    import math
    import os

    import pyarrow.parquet as pq

    from bazaarflow.plans import fetch

    rows = pq.read_table(os.path.join(odd, "fetch_log.parquet")).to_pylist()
    first = {}
    for r in rows:
        first.setdefault((r["item_id"], r["attempt"]), r)
    by_outcome = {}
    for r in first.values():
        by_outcome.setdefault(r["outcome"], []).append(r["latency_ms"])
    got = {r.outcome: r for r in fetch.fetch_latency_by_outcome(spark, odd).collect()}
    assert set(got) == set(by_outcome)
    for outcome, values in by_outcome.items():
        g = got[outcome]
        timed = sorted(v for v in values if v is not None)
        assert (g.attempts, g.timed_attempts) == (len(values), len(timed))
        if not timed:
            assert g.median_latency_ms is None
            continue
        n = len(timed)
        assert g.max_latency_ms == timed[-1]
        assert math.isclose(g.mean_latency_ms, sum(timed) / n, rel_tol=1e-9)
        for p, v in ((0.5, g.median_latency_ms), (0.95, g.p95_latency_ms)):
            lo = sum(1 for x in timed if x < v) + 1
            hi = sum(1 for x in timed if x <= v)
            target = p * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_empty_log_still_has_headline_rows(spark):
    schema = ("ip string, timestamp string, method string, path string, status string, "
              "bytes string, user_agent string")
    empty = spark.createDataFrame([], schema)
    rep = {(r.dimension, r.key): (r.requests, r.share_pct) for r in logs.report(empty).collect()}
    assert rep == {("total", None): (0, 0.0), ("error_5xx", None): (0, 0.0)}
    ok_only = spark.createDataFrame([("1.1.1.1", "2025-03-01T10:00:00", "GET", "/", "200", "1", "ua")],
                                    schema)
    rep = {(r.dimension, r.key): r.requests for r in logs.report(ok_only).collect()}
    assert rep[("error_5xx", None)] == 0 and rep[("total", None)] == 1
