"""Funnel and buyer values against plain Python over the tables."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from statistics import median

import pytest

from bazaarflow.plans import customers

SCHEMA = "event_id long, user_id long, event_type string, ts timestamp_ntz, amount double"


def _events(spark, folder):
    rows = spark.read.parquet(f"{folder}/shop_events.parquet").collect()
    return [(r.event_id, r.user_id, (r.event_type or "").strip().lower(), r.ts, r.amount) for r in rows]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_funnel_matches_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    times = defaultdict(lambda: defaultdict(list))
    for _, user, kind, ts, _ in _events(spark, folder):
        if user is not None and ts is not None:
            times[user][kind].append(ts)
    users, waits = [0] * 4, [[] for _ in range(4)]
    for kinds in times.values():
        at = None
        for k, kind in enumerate(customers.FUNNEL):
            later = [t for t in kinds[kind] if at is None or t >= at]
            if not later:
                break
            users[k] += 1
            if k:
                waits[k].append((min(later) - at).total_seconds())
            at = min(later)
    found = sorted(customers.purchase_funnel(spark, folder).collect())
    assert [r.users for r in found] == users
    assert [r.median_seconds for r in found] == [median(w) if w else None for w in waits]
    assert found[0].share_of_previous_pct is None


def test_funnel_of_no_events_has_four_steps(spark):
    found = customers.funnel(spark.createDataFrame([], SCHEMA)).collect()
    assert sorted((r.step, r.users, r.share_of_previous_pct) for r in found) == [
        (k, 0, None) for k in range(1, 5)]


def test_buyer_values_match_python(spark, sf001):
    net, bought = defaultdict(float), defaultdict(int)
    for _, user, kind, _, amount in set(_events(spark, sf001)):
        if kind in ("purchase", "refund"):
            amount = 0.0 if amount is None or math.isnan(amount) else amount
            net[user] += amount if kind == "purchase" else -amount
            bought[user] += kind == "purchase"
    net = {u: round(v, 2) for u, v in net.items() if bought[u]}
    order = sorted(net.values())
    found = customers.customer_value(spark, sf001).collect()
    assert {r.user_id: (r.purchases, r.net_amount) for r in found} == {u: (bought[u], v) for u, v in net.items()}
    for r in found:
        assert r.buyers_below_pct == pytest.approx(100 * bisect_left(order, r.net_amount) / (len(order) - 1))
