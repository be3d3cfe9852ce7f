"""Search terms, faulty orders and the way of products, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from bazaarflow.plans import logs, products, sales
from bazaarflow.session import run_dir


def test_search_terms_decode_and_count_clients(spark):
    rows = [("a", "/s?q=Red+lamp%20red"), ("a", "/s?x=1&q=red"), ("b", "/s?q=c%2B%2B&q=no"),
            ("b", "/s?q=50%25+5%+caf%C3%A9%E3%80%80RED"), ("c", "/s?Q=no&qq=no"), ("c", "/q=no"),
            ("c", "/s?q&q=no"), ("c", "/s?q="), (None, None)]
    found = logs.count_search_terms(spark.createDataFrame(rows, "ip string, path string"))
    assert {r.term: (r.searches, r.clients) for r in found.collect()} == {
        "red": (3, 2), "lamp": (1, 1), "c++": (1, 1), "50%": (1, 1), "5%": (1, 1), "café": (1, 1)}


def test_order_issues_name_field_and_reason(spark):
    columns = "order_id string, order_date string, region string, category string, " \
              "quantity string, unit_price string, discount string"
    good = ("good", "2025-02-28", "North", "Tea", "900000", "2.5", "1")
    rows = [good, ("dates", "2025-02-30", "　", "tea", "1", "2", "0"),
            ("numbers", "2025-02-01", "North", "Tea", "0", "two", "1.5"),
            ("numbers", "2025-02-01", "North", "Tea", "0", "two", "1.5"),
            ("empty", None, None, None, None, "", " ")]
    codes = spark.createDataFrame([("Tea",), ("Tea",), (None,)], "category string")
    found = sales.find_order_issues(spark.createDataFrame(rows, columns), codes).collect()
    assert len(found) == 3
    assert {r.order_id: [tuple(i) for i in r.issues] for r in found} == {
        "dates": [("category", "unknown"), ("order_date", "format"), ("region", "missing")],
        "numbers": [("discount", "range"), ("quantity", "range"), ("unit_price", "type")],
        "empty": [(f, "missing") for f in sorted(sales.REQUIRED_COLUMNS) if f != "order_id"]}


def test_products_are_followed_to_their_last_stage(spark):
    at = dt.datetime(2025, 7, 20)
    log = spark.createDataFrame([(1, 1, "ok"), (2, 1, "ok"), (3, 1, "timeout"), (3, 4, "ok"),
                                 (4, 2, "ok"), (4, 2, "ok")], "item_id long, attempt int, outcome string")
    records = spark.createDataFrame(
        [(1, "Cup", "Home", 5.0, at), (1, "Cup", "Home", -5.0, at), (4, "", "Home", 5.0, at),
         (5, "Mat", "Home", 5.0, at)],
        "id long, name string, category string, price double, fetched_at timestamp_ntz")
    found = {r.item_id: tuple(r)[1:] for r in products.follow_products(log, records).collect()}
    assert found == {1: (True, True, 2, 1, "loaded"), 2: (True, True, 0, 0, "lost"),
                     3: (True, False, 0, 0, "failed"), 4: (True, True, 1, 0, "rejected"),
                     5: (False, False, 1, 1, "loaded")}


def test_product_collection_writes_products_per_stage(spark, sf001):
    out = run_dir(spark, "collection-test")
    followed = products.product_collection(spark, sf001, out)
    stages = {r.stage: r.products for r in spark.read.parquet(f"{out}/stages").collect()}
    assert sum(stages.values()) == followed.count() > 0
    assert followed.selectExpr("sum(records)").first()[0] == \
        spark.read.parquet(f"{sf001}/product_records.parquet").count()
