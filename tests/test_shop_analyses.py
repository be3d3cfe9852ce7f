"""Outages, visitors, survival, category matching and range quantiles against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarflow.operators.quantiles import quantile_by_ranges
from bazaarflow.operators.running import running_totals
from bazaarflow.plans import categories, customers, logs, survival, traffic
from tests.conftest import assert_same_rows, duck

CASES = [(traffic.outage_impact, traffic.OUTAGE_IMPACT_SQL), (survival.subscriber_survival, survival.SUBSCRIBER_SURVIVAL_SQL),
         (customers.user_retention, customers.USER_RETENTION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_outage_meets_visits(spark):
    # Made up: /cart fails for three seconds; one visit ends there, one goes on, one is elsewhere.
    line = lambda ip, second, path, status: (ip, "agent", f"2025-03-01T10:00:{second:02}", path, status)
    log = [line("a", 1, "/cart?x=1", "500"), line("a", 2, "/cart", "503"), line("b", 3, "/cart", "500"), line("b", 9, "/", "200"),
           line("c", 0, "/", "200"), line("c", 30, "/", "200"), line("d", 4, "/cart", "200"), line("d", 5, "/cart", "500"),
           line("e", 40, "/", "200")]
    got = traffic.find_outages(spark.createDataFrame(log, "ip string, user_agent string, timestamp string, path string, status string"))
    assert [(r.page, r.started_at.second, r.ended_at.second, *r[3:]) for r in got.collect()] == [("/cart", 1, 3, 3, 3, 2, 1)]


def test_visits_spread_over_more_tasks_when_the_log_grows(spark, monkeypatch):
    # Made up: 400 clients with two requests each.
    log = spark.createDataFrame([(f"c{k % 400}", f"agent {k % 2}", f"2025-03-01T10:00:0{k % 7}", "/", "200") for k in range(800)],
                                "ip string, user_agent string, timestamp string, path string, status string")
    monkeypatch.setattr(logs, "LINES_PER_TASK", 50)
    found = logs.visits(log)
    assert found.count() == 400 and found.rdd.getNumPartitions() >= 800 // 50


def test_visitors_are_close_to_the_exact_number(spark, sf001):
    exact = {}
    for unit in (*traffic.PERIODS, "all"):
        start = "NULL" if unit == "all" else f"CAST(date_trunc('{unit}', seen_at) AS TIMESTAMP)"
        for period, requests, visitors in duck(sf001).execute(f"""
                SELECT {start} AS period, COUNT(*), COUNT(DISTINCT (ip, user_agent))
                FROM (SELECT *, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS seen_at FROM access_log
                      WHERE regexp_full_match(timestamp, '[0-9-]{{10}}T[0-9:]{{8}}')) WHERE seen_at IS NOT NULL GROUP BY period""").fetchall():
            exact[unit, period] = requests, visitors
    got = {(r.unit, r.period_start): (r.requests, r.visitors) for r in traffic.visitors_by_period(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, (requests, visitors) in exact.items():
        assert got[key][0] == requests and abs(got[key][1] - visitors) <= max(2, 0.05 * visitors)


def plain_log_rank(rows):
    """Statistic with the last contract left out, from the definition."""
    groups = sorted({r[0] for r in rows})
    u, v = np.zeros(len(groups)), np.zeros((len(groups), len(groups)))
    for month in {m for _, m, left in rows if left == 1}:
        at_risk = np.array([sum(c == g and m >= month for c, m, _ in rows) for g in groups])
        gone = np.array([sum(c == g and m == month and left == 1 for c, m, left in rows) for g in groups])
        n, d = at_risk.sum(), gone.sum()
        u += gone - d * at_risk / n
        if n > 1:
            share = at_risk / n
            v += d * (n - d) / (n - 1) * (np.diag(share) - np.outer(share, share))
    return u[:-1] @ np.linalg.inv(v[:-1, :-1]) @ u[:-1]


def test_log_rank_equals_definition(spark):
    rng = random.Random(4)
    rows = [(c, rng.randrange(20 + 5 * k), int(rng.random() < 0.5)) for k, c in enumerate("abc") for _ in range(60)]
    test = lambda data: survival.compare_survival(survival.months_stayed(
        spark.createDataFrame(data, "contract string, tenure_months int, churn int"))).orderBy("contract").collect()
    got = test(rows)
    assert [r.subscribers for r in got] == [60, 60, 60] and got[0].degrees_of_freedom == 2
    assert got[0].statistic == pytest.approx(plain_log_rank(rows), rel=1e-9)
    assert got[0].p_value == pytest.approx(math.exp(-got[0].statistic / 2), rel=1e-9)
    assert sum(r.observed for r in got) == pytest.approx(sum(r.expected for r in got))
    alone, = test(rows[:60])
    assert alone.statistic is None and alone.p_value is None and alone.degrees_of_freedom == 0
    assert test([]) == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_categories_match_the_nearest_code(spark):
    rng = random.Random(9)
    codes = ["Gadgets", "Snacks", "Snack", "Toys", "ab", "é"]
    texts = {"", "a", "x", "toy", "snacks", "snackz", "gadgets gadgets gadgets", "éé"}
    for code in codes * 12:
        text = list(code.lower())
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choice(["", "q", "s"])
        texts.add("".join(text))
    found = categories.match_texts(spark.createDataFrame([(t,) for t in texts], "category_text string"),
                                   spark.createDataFrame([(c,) for c in codes], "category string"))
    want = {}
    for text in texts:
        distance, code = min((edits(text, c.lower()), c) for c in codes)
        want[text] = (code, distance) if distance <= 2 else (None, None)
    assert {r.category_text: (r.matched_category, r.distance) for r in found.collect()} == want


def test_category_rows_add_up(spark, odd):
    got = categories.category_matches(spark, odd).collect()
    named = "lower(trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(12288))) != ''"
    for column, table in (("order_rows", "shop_orders"), ("product_rows", "product_records")):
        assert sum(r[column] for r in got) == duck(odd).execute(f"SELECT COUNT(*) FROM {table} WHERE {named}").fetchone()[0]
    assert {r.distance for r in got if r.category_text == "gadgets"} == {0}


@pytest.mark.parametrize("p", [0.0, 0.25, 0.5, 1.0])
def test_range_quantiles_are_exact(spark, p):
    rng = random.Random(3)
    values = {"a": [rng.gauss(0, 9) for _ in range(501)], "b": [1.0, 1.0, 5.0, 6.0], "c": [2.0]}
    rows = spark.createDataFrame([(k, x) for k, own in values.items() for x in own], "k string, v double")
    counts = rows.groupBy("k", "v").agg(F.count("*").alias("n"))
    got = {r.k: r["quantile"] for r in quantile_by_ranges(counts, "k", "v", "n", p).collect()}
    assert got == {k: pytest.approx(np.quantile(own, p)) for k, own in values.items()}


def test_running_totals_across_runs(spark):
    rows = spark.range(20_000).selectExpr("id", "'one' AS k", "1 AS v")
    assert running_totals(rows, "k", F.col("id"), ["id"], ["v"]).where("v != id + 1").isEmpty()
