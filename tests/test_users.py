"""User validation against a plain-Python statement of the same rules,
over the odd tables (nulls, repeats, malformed records) and made-up pages."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from bazaarflow.plans import users

TRUE_WORDS = {"1", "t", "true", "y", "yes", "on"}
FALSE_WORDS = {"0", "f", "false", "n", "no", "off"}
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return int(v.strip())
    return None


def _bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and v in (0, 1):
        return v == 1
    if isinstance(v, str):
        w = v.lower()
        return True if w in TRUE_WORDS else False if w in FALSE_WORDS else None
    return None


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM.match(v.strip()):
        return float(v.strip())
    return None


def _day(v):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def py_errors(rec) -> dict[str, str]:
    """Field -> first failing code, following the stated user rules."""
    errs = {}
    rec = rec if isinstance(rec, dict) else {}

    def absent(obj, k):
        return k not in obj or obj[k] is None

    def check(field, obj, key, steps):
        if absent(obj, key):
            errs[field] = "missing"
            return
        for code, failed in steps:
            if failed(obj[key]):
                errs[field] = code
                return

    check("id", rec, "id", [("type", lambda v: _int(v) is None), ("range", lambda v: _int(v) <= 0)])
    check("username", rec, "username", [("type", lambda v: not isinstance(v, str)),
                                        ("length", lambda v: len(v) < 1)])
    check("email", rec, "email", [("type", lambda v: not isinstance(v, str)),
                                  ("format", lambda v: "@" not in v.strip().lower())])
    check("age", rec, "age", [("type", lambda v: _int(v) is None),
                              ("range", lambda v: not 0 <= _int(v) <= 120)])
    check("is_active", rec, "is_active", [("type", lambda v: _bool(v) is None)])
    check("signup_date", rec, "signup_date", [("type", lambda v: not isinstance(v, str)),
                                              ("format", lambda v: _day(v) is None)])
    check("profile", rec, "profile", [("type", lambda v: not isinstance(v, dict))])
    if "profile" not in errs:
        p = rec["profile"]
        check("profile.country", p, "country", [("type", lambda v: not isinstance(v, str)),
                                                ("choice", lambda v: v not in users.COUNTRIES)])
        check("profile.tier", p, "tier", [("type", lambda v: not isinstance(v, str)),
                                          ("choice", lambda v: v not in users.TIERS)])
        check("profile.score", p, "score", [("type", lambda v: _number(v) is None),
                                            ("range", lambda v: not 0 <= _number(v) <= 100)])
    check("tags", rec, "tags", [("type", lambda v: not isinstance(v, list))])
    if "tags" not in errs:
        for i, t in enumerate(rec["tags"]):
            if not isinstance(t, str):
                errs[f"tags.{i}"] = "type"
    return errs


def _expected(pages):
    errors, valid, total = set(), {}, 0
    for page_id, body in pages:
        for pos, rec in enumerate(json.loads(body)["results"], start=1):
            total += 1
            e = py_errors(rec)
            errors |= {(page_id, pos, f, c) for f, c in e.items()}
            if not e:
                valid[(page_id, pos)] = (_int(rec["id"]), rec["email"].strip().lower(), _int(rec["age"]),
                                         _bool(rec["is_active"]), _day(rec["signup_date"]),
                                         _number(rec["profile"]["score"]), list(rec["tags"]))
    return errors, valid, total


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_validation_matches_python_rules(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = pq.read_table(os.path.join(path, "user_pages.parquet")).to_pylist()
    want_errors, want_valid, total = _expected([(r["page_id"], r["body"]) for r in t])
    checked = users.check_records(spark.read.parquet(os.path.join(path, "user_pages.parquet")))
    got_errors = {(r.page_id, r.position, r.field, r.code) for r in users.error_rows(checked).collect()}
    assert got_errors == want_errors
    got_valid = {(r.page_id, r.position): (r.id, r.email, r.age, r.is_active, r.signup_date,
                                           r.score, list(r.tags))
                 for r in users.valid_users(checked).collect()}
    assert got_valid == want_valid
    c = users.counts(checked).first()
    assert c.total_records == total
    assert c.valid_records + c.invalid_records == total
    assert c.error_count == len(want_errors) >= c.invalid_records


def test_made_up_records(spark):
    # Made-up user records for the test, one oddity each.
    base = {"id": 1, "username": "a", "email": " A@B.C ", "age": 30, "is_active": "on",
            "signup_date": "2024-02-29", "profile": {"country": "KR", "tier": "pro", "score": "55.5"},
            "tags": ["x"], "extra": 1}
    variants = [
        base,
        {**base, "id": "7"}, {**base, "id": 3.0}, {**base, "id": 3.5}, {**base, "id": True},
        {**base, "id": 0}, {k: v for k, v in base.items() if k != "email"}, {**base, "email": None},
        {**base, "email": "nobody"}, {**base, "username": ""}, {**base, "age": 121},
        {**base, "age": "44"}, {**base, "is_active": "maybe"}, {**base, "is_active": 1},
        {**base, "signup_date": "2023-02-29"}, {**base, "profile": None}, {**base, "profile": "x"},
        {**base, "profile": {"country": "kr", "tier": "Pro", "score": 101}},
        {**base, "profile": {"tier": "pro", "score": "n/a"}}, {**base, "tags": "ai,data"},
        {**base, "tags": [1, None, "ok"]}, {**base, "tags": []},
    ]
    body = json.dumps({"status": "ok", "count": len(variants), "results": variants})
    pages = spark.createDataFrame([(1, body)], "page_id bigint, body string")
    checked = users.check_records(pages)
    got = {}
    for r in users.error_rows(checked).collect():
        got.setdefault(r.position, {})[r.field] = r.code
    for pos, rec in enumerate(variants, start=1):
        assert got.get(pos, {}) == py_errors(rec), (pos, rec)
    first = users.valid_users(checked).filter("position = 1").first()
    assert first.email == "a@b.c" and first.is_active is True and first.score == 55.5
    quarantine = users.quarantine(checked).filter("position = 4").first()
    assert json.loads(quarantine.record)["id"] == 3.5 and quarantine.record_id is None


def test_user_records_keep_envelope_and_order(spark, odd):
    recs = users.user_records(spark, odd)
    t = pq.read_table(os.path.join(odd, "user_pages.parquet")).to_pylist()
    want = {(r["page_id"], i): rec for r in t
            for i, rec in enumerate(json.loads(r["body"])["results"], start=1)}
    got = {(r.page_id, r.position): json.loads(r.record) for r in recs.collect()}
    assert got == want


def test_country_tier_summary_matches_python(spark, odd):
    t = pq.read_table(os.path.join(odd, "user_pages.parquet")).to_pylist()
    groups = {}
    for r in t:
        for rec in json.loads(r["body"])["results"]:
            if py_errors(rec):
                continue
            key = (rec["profile"]["country"], rec["profile"]["tier"])
            g = groups.setdefault(key, [0, 0, 0.0, 0])
            g[0] += 1
            g[1] += bool(_bool(rec["is_active"]))
            g[2] += _number(rec["profile"]["score"])
            g[3] += _int(rec["age"])
    got = {(r.country, r.tier): r for r in users.user_country_tier_summary(spark, odd).collect()}
    assert set(got) == set(groups)
    for key, (n, active, score, age) in groups.items():
        r = got[key]
        assert (r.users, r.active_users) == (n, active)
        assert math.isclose(r.mean_score, score / n, rel_tol=1e-9)
        assert math.isclose(r.mean_age, age / n, rel_tol=1e-9)


def test_every_page_is_read_or_kept_as_unreadable(spark):
    # Bodies made up and damaged for this test.
    bodies = ['{"status": "ok", "count": 1, "results": [{"id": 1, "id": 2}]}',
              '{"status": "ok", "count": 2, "results": [{"id": 3}, {"id"', "", None, "<html>",
              '{"status": "ok", "count": 0, "results": []}', '{"status": "ok", "count": 0}']
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    read = users.unnest_pages(pages).selectExpr("page_id", "variant_get(rec, '$.id', 'int') AS id")
    assert [tuple(r) for r in read.collect()] == [(0, 2)]
    kept = {r.page_id: r.body for r in users.unreadable_pages(pages).collect()}
    assert kept == {k: bodies[k] for k in (1, 2, 3, 4)}
