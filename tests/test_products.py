"""Product load: known answers on made-up rows, a brute-force check over the
odd table, and the written CSV and Parquet outputs read back."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from bazaarflow.plans import products
from bazaarflow.session import run_dir

SCHEMA = "id bigint, name string, category string, price double, fetched_at timestamp_ntz"
T0 = dt.datetime(2025, 7, 20, 9, 0, 0)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_split_and_all_errors_kept(spark):
    rows = [(1, "Pen", "food", 10.0, T0), (0, "", "\t　", float("nan"), T0),
            (None, None, None, None, T0)]
    valid, invalid = products.split_products(_rows(spark, rows))
    assert valid.count() == 1
    errs = {r.fetched_at and (r.id,): [tuple(e) for e in r.errors] for r in invalid.collect()}
    assert [("category", "empty"), ("id", "range"), ("name", "length"), ("price", "range")] in errs.values()
    assert [("category", "missing"), ("id", "missing"), ("name", "missing"), ("price", "missing")] in errs.values()


def _py_errors(r):
    e = []
    cat = r["category"]
    if cat is None:
        e.append(("category", "missing"))
    elif cat.strip().lower() == "":
        e.append(("category", "empty"))
    if r["id"] is None:
        e.append(("id", "missing"))
    elif r["id"] <= 0:
        e.append(("id", "range"))
    if r["name"] is None:
        e.append(("name", "missing"))
    elif len(r["name"]) < 1:
        e.append(("name", "length"))
    p = r["price"]
    if p is None:
        e.append(("price", "missing"))
    elif math.isnan(p) or p <= 0:
        e.append(("price", "range"))
    return e


def test_rules_match_python_over_odd_rows(spark, odd):
    path = os.path.join(odd, "product_records.parquet")
    raw = pq.read_table(path).to_pylist()
    _, invalid = products.split_products(spark.read.parquet(path))
    got = sorted((r.id, r.fetched_at, tuple(tuple(e) for e in r.errors)) for r in invalid.collect()
                 if True)
    want = sorted((r["id"], r["fetched_at"], tuple(_py_errors(r))) for r in raw if _py_errors(r))
    assert got == want


def test_load_writes_csv_with_bom_and_parquet(spark, odd):
    out = run_dir(spark, "test-product-load")
    res = products.load_products(spark, spark.read.parquet(os.path.join(odd, "product_records.parquet")), out)
    counts = res["counts"].first()
    assert counts.valid + counts.invalid == counts.total and counts.rows_saved == counts.valid
    saved = spark.read.parquet(f"{out}/products_parquet")
    assert saved.columns == products.VALID_COLUMNS
    assert dict(saved.dtypes)["price"] == "double"
    local = out[len("file:"):] if out.startswith("file:") else out
    parts = [f for f in os.listdir(f"{local}/products_csv") if f.endswith(".csv")]
    with open(os.path.join(local, "products_csv", parts[0]), encoding="utf-8") as fh:
        assert fh.read(3) == "﻿id"
    back = spark.read.option("header", True).csv(f"{out}/products_csv")
    assert back.count() == counts.valid
    # Normalising a normalised category changes nothing.
    again, _ = products.split_products(saved)
    assert sorted(r.category for r in again.collect()) == sorted(r.category for r in saved.collect())


def test_load_stores_counts(spark):
    # Made-up records: two good ones, one without a price and one blank category.
    rows = [(11, "Kite", "\tToys ", 4500.0, T0), (12, "Lamp", "HOMEWARE", 99.5, T0),
            (13, "Rope", "Toys", None, T0), (14, "Mug", " ", 20.0, T0)]
    out = run_dir(spark, "test-load-counts")
    loaded = products.load_products(spark, _rows(spark, rows), out)
    assert sorted(r.category for r in loaded["valid"].collect()) == ["homeware", "toys"]
    counts = spark.read.parquet(f"{out}/counts").first()
    assert (counts.total, counts.valid, counts.invalid, counts.rows_saved) == (4, 2, 2, 2)


def test_newest_products_match_python(spark, sf001):
    valid, _ = products.split_products(spark.read.parquet(f"{sf001}/product_records.parquet"))
    newest = {}
    for r in valid.collect():
        newest[r.id] = max(newest.get(r.id, ()), (r.fetched_at, r.name, r.category, r.price))
    found = products.newest_products(spark.read.parquet(f"{sf001}/product_records.parquet")).collect()
    assert {r.id: (r.fetched_at, r.name, r.category, r.price) for r in found} == newest
    assert len(found) == len(newest)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_history_matches_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    states = {}
    for r in products.product_etl(spark, folder).collect():
        key, state = (r.id, r.fetched_at), (r.name, r.category, r.price)
        states[key] = max(states.get(key, state), state)
    want = {}
    for (product, at), state in sorted(states.items()):
        held = want.setdefault(product, [])
        if not held or held[-1][0] != state:
            held.append((state, at))
    got = sorted(map(tuple, products.product_history(spark, folder).collect()))
    assert got == [(product, k + 1, *state, at, held[k + 1][1] if k + 1 < len(held) else None)
                   for product, held in sorted(want.items()) for k, (state, at) in enumerate(held)]


def test_return_to_an_earlier_state_is_a_new_version(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    # Made up: the price goes up and back; one row repeats, one is invalid, two share a moment.
    rows = [(1, "Pen", "Toys", 5.0, at(1)), (1, "Pen", " toys", 5.0, at(2)), (1, "Pen", "Toys", 9.0, at(3)), (1, "Pen", "Toys", -1.0, at(4)),
            (1, "Pen", "Toys", 5.0, at(5)), (1, "Pen", "Toys", 4.0, at(5)), (2, "Cup", "Toys", 1.0, at(1))]
    table = spark.createDataFrame(rows, "id long, name string, category string, price double, fetched_at timestamp_ntz")
    got = sorted((r.id, r.version, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in products.versions(table).collect())
    assert got == [(1, 1, 5, 1, 3), (1, 2, 9, 3, 5), (1, 3, 5, 5, None), (2, 1, 1, 1, None)]
