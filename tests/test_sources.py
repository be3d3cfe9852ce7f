"""Sources and sinks on small files written by the test."""

from __future__ import annotations

import json

from bazaarflow.plans import users
from bazaarflow.session import run_dir
from bazaarflow.sources import (
    query_frames, read_back_counts, read_csv_text, read_csv_typed, read_json_pages, run_stamp, write_csv_with_bom,
    write_snapshot,
)


def test_csv_text_keeps_empty_strings_and_drops_bom(spark, tmp_path):
    path = tmp_path / "log.csv"
    # Made-up access-log lines; the second has empty fields.
    path.write_text("﻿ip,status,bytes\n10.0.0.1,200,12\n10.0.0.2,,-\n", encoding="utf-8")
    df = read_csv_text(spark, str(path))
    assert df.columns == ["ip", "status", "bytes"]
    assert [tuple(r) for r in df.collect()] == [("10.0.0.1", "200", "12"), ("10.0.0.2", "", "-")]
    got = query_frames(spark, "SELECT count(*) AS n FROM {log} WHERE status = ''", log=df).first()
    assert got.n == 1


def test_csv_with_bom_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b", None), (2, "ü", 2.5)], "id int, name string, x double")
    out = str(tmp_path / "out")
    write_csv_with_bom(df, out)
    back = read_csv_text(spark, out)
    assert back.columns == ["id", "name", "x"]
    assert sorted(tuple(r) for r in back.collect()) == [("1", "a b", ""), ("2", "ü", "2.5")]
    counts = read_back_counts(spark, out, "csv").first()
    assert (counts.rows_read, counts.columns_read) == (2, 3)


def test_json_page_files_feed_user_validation(spark, tmp_path):
    # Made-up envelopes, one per line.
    rec = {"id": 1, "username": "u", "email": "u@x", "age": 3, "is_active": True,
           "signup_date": "2024-01-01", "profile": {"country": "KR", "tier": "pro", "score": 1},
           "tags": []}
    lines = [json.dumps({"status": "ok", "count": 2, "results": [rec, {**rec, "age": -1}]}),
             "", json.dumps({"status": "partial", "count": 9, "results": [rec]})]
    (tmp_path / "pages.jsonl").write_text("\n".join(lines), encoding="utf-8")
    pages = read_json_pages(spark, str(tmp_path / "pages.jsonl"))
    assert pages.count() == 2
    checked = users.check_records(pages.select("page_id", "body"))
    c = users.counts(checked).first()
    assert (c.total_records, c.valid_records, c.invalid_records) == (3, 2, 1)
    multi = read_json_pages(spark, str(tmp_path / "pages.jsonl"), multi_line=True)
    assert multi.count() == 1


def test_snapshots_keep_earlier_runs(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    root = str(tmp_path / "snap")
    write_snapshot({"t": df}, root, "20250101_000000")
    write_snapshot({"t": df}, root, "20250102_000000")
    write_snapshot({"t": df}, root, "20250102_000000")
    back = spark.read.parquet(f"{root}/t")
    assert sorted((r.run_ts, r.x) for r in back.collect()) == [("20250101_000000", 1),
                                                               ("20250102_000000", 1)]


def test_csv_keeps_every_character(spark):
    # Made-up values with what CSV writers tend to lose.
    values = [" lead", "trail ", "tab\t", 'quote "x"', "back\\slash", "line\nbreak", "a,b", "\\\"", ""]
    out = run_dir(spark, "test-faithful")
    write_csv_with_bom(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string"), out)
    back = {int(r.i): r.v for r in read_csv_text(spark, out, multi_line=True).collect()}
    assert [back[i] for i in range(len(values))] == values


def test_typed_csv_follows_its_schema(spark):
    out = run_dir(spark, "test-typed")
    spark.createDataFrame([("S1", "12", ""), ("S2", "x", "3.5")], "id string, n string, d string").write.option(
        "header", True).csv(out)
    rows = {r.id: (r.n, r.d) for r in read_csv_typed(spark, out, "id string, n int, d double").collect()}
    assert rows == {"S1": (12, None), "S2": (None, 3.5)}


def test_stamps_of_one_second_differ():
    assert len({run_stamp() for _ in range(3)}) == 3
