"""Site visits, the user directory and typed CSV files."""

from __future__ import annotations

from collections import defaultdict

import pytest

from bazaarflow.plans import churn, logs, users
from bazaarflow.session import run_dir
from bazaarflow.sources import write_csv
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_visits_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(logs.site_visits(spark, folder), logs.SITE_VISITS_SQL, folder)


def test_visits_run_across_midnight_and_end_after_a_long_pause(spark):
    lines = [("a", "x", t, p, s) for t, p, s in [
        ("2025-03-01T23:50:00", "/b", "200"), ("2025-03-01T23:50:00", "/a", "500"),
        ("2025-03-02T00:20:00", "/c", "200"), ("2025-03-02T00:50:01", "/d", "503"),
        ("2025-03-02T25:00:00", "/e", "200"), ("2025-03-02T00:50:01\n", "/f", "200")]]
    log = spark.createDataFrame(lines, "ip string, user_agent string, timestamp string, path string, status string")
    found = sorted((str(r.started_at), str(r.ended_at), r.requests, r.error_requests, r.entry_path, r.exit_path)
                   for r in logs.visits(log).collect())
    assert found == [("2025-03-01 23:50:00", "2025-03-02 00:20:00", 3, 1, "/a", "/c"),
                     ("2025-03-02 00:50:01", "2025-03-02 00:50:01", 1, 1, "/d", "/d")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_directory_matches_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pages = [(r.page_id, r.fetched_at) for r in spark.read.parquet(f"{folder}/user_pages.parquet").collect()]
    fetched = defaultdict(list)
    for page, at in pages:
        fetched[page].append(at)
    newest, records = {}, defaultdict(int)
    for r in users.validate_users(spark, folder).dropDuplicates(["page_id", "position"]).collect():
        for at in fetched[r.page_id]:
            records[r.id] += 1
            key = (at is not None, at, r.page_id, r.position)
            if r.id not in newest or key > newest[r.id][0]:
                newest[r.id] = key, r
    sharing = defaultdict(int)
    for _, r in newest.values():
        sharing[r.email] += 1
    found = users.user_directory(spark, folder).collect()
    assert len(found) == len(newest)
    for r in found:
        (_, at, *_), want = newest[r.id]
        assert r.records == records[r.id]
        assert (r.username, r.email, r.score, r.tags, r.last_seen_at, r.ids_with_email) == (
            want.username, want.email, want.score, want.tags, at, sharing[want.email])


def test_subscriber_file_keeps_every_value(spark):
    texts = [" a ", 'say "hi"', "x,y", "two\nlines", "cr\r\nlf", "back\\slash", '\\"', "#", "'", None, "\t", "NULL"]
    rows = [(f"id {k}", t, k, None, 0.1 + k / 3, 1e-17, t, "card", None, 1) for k, t in enumerate(texts)]
    path = run_dir(spark, "test-subscribers")
    write_csv(spark.createDataFrame(rows + [("id x", "", *rows[0][2:])], churn.SUBSCRIBER_SCHEMA), path)
    found = sorted(map(tuple, churn.load_subscribers(spark, path).collect()))
    assert found == sorted(rows + [("id x", None, *rows[0][2:])])


def test_pages_delivered_twice_count_twice(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/user_pages.parquet").limit(5)
    once, twice = (users.directory(users.valid_users(users.check_records(p)), p) for p in (pages, pages.union(pages)))
    total = lambda found: found.agg({"records": "sum"}).first()[0]
    assert total(twice) == 2 * total(once) and twice.count() == once.count()
