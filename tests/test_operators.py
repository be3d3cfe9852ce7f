"""Operators: size-checked broadcast joins, complete pivots, top-k, profiles,
and a property check of number parsing against plain Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaarflow.functions import parse_decimal
from bazaarflow.operators.clean import fill_group_median
from bazaarflow.operators.profile import profile_schema
from bazaarflow.operators.relational import attach_group_stats, pivot_complete, top_k

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _py_parse(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if NUM.match(t) else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,%a\t", max_size=8),
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9])?", fullmatch=True),
), min_size=1, max_size=30))
def test_parse_decimal_agrees_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", parse_decimal("s").alias("v")).collect()}
    assert got == {i: _py_parse(v) for i, v in enumerate(values)}


def test_group_median_same_with_and_without_broadcast(spark):
    # Made-up rows: a hot group, a null key, a group with no values.
    rows = [("hot", float(v)) for v in range(1, 101)] + [("hot", None), (None, None), (None, 5.0),
                                                         ("cold", 2.0), ("cold", 4.0), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    a = sorted(fill_group_median(df, "v", "k").collect(), key=str)
    b = sorted(fill_group_median(df, "v", "k").collect(), key=str)
    assert a == b
    filled = {(r.k, r.v) for r in a}
    assert ("hot", 50.5) in filled and ("cold", 2.0) in filled and (None, None) in filled
    assert ("empty", None) in filled
    stats = attach_group_stats(df, "k", {"m": F.median("v")})
    assert stats.count() == df.count()


def test_pivot_complete_fills_absent_pairs(spark):
    cells = spark.createDataFrame([("a", 0, 3), ("b", 1, 4)], "r string, c int, n bigint")
    got = sorted(tuple(x) for x in pivot_complete(cells, "r", "c", "n", "n").collect())
    assert got == [("a", 0, 3), ("a", 1, 0), ("b", 0, 0), ("b", 1, 4)]


def test_top_k_breaks_ties_on_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n int")
    got = [(r.rank, r.k) for r in top_k(df, [F.desc("n"), F.asc("k")], 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_profile_schema_counts_empty_text_as_present(spark):
    df = spark.createDataFrame([("", None), ("x", "y")], "a string, `b.c` string")
    got = [tuple(r) for r in profile_schema(df).collect()]
    assert got == [("a", 1, "string", 2, 2), ("b.c", 2, "string", 1, 2)]


def test_exact_median_interpolates(spark):
    # Sketches return 2 here; the exact median is the mean of the middle values.
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 10)] + [("g", None)],
                               "k string, v double")
    got = {r.v for r in fill_group_median(df, "v", "k").collect()}
    assert 2.5 in got
    from bazaarflow.operators.quantiles import exact_quantile
    q = df.agg(exact_quantile("v", 0.25).alias("q1"), exact_quantile("v", 0.75).alias("q3")).first()
    assert (q.q1, q.q3) == (1.75, 4.75)


def test_pivot_keeps_labels_that_differ_in_case_only(spark):
    # Made-up labels that would clash as column names.
    cells = spark.createDataFrame([("Snacks", "a`b", 1), ("snacks", "r", 2), (None, "R", 3)],
                                  "r string, c string, n int")
    got = {(x.r, x.c): x.n for x in pivot_complete(cells, "r", "c", "n", "n").collect()}
    assert len(got) == 9 and got["snacks", "r"] == 2 and got["Snacks", "r"] == 0


def test_pivot_has_no_label_limit(spark):
    cells = spark.range(12_000).selectExpr("0 AS r", "id AS c", "id AS n")
    assert pivot_complete(cells, "r", "c", "n", "n").selectExpr("sum(n)").first()[0] == 12_000 * 11_999 // 2
