"""Column helpers and distribution tails on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bazaarflow.functions import (
    date_display, is_blank, normalize_lower, parse_decimal, parse_iso_date, percent_change,
    round_half_even, strip_ws,
)
from bazaarflow.functions.distributions import chi2_sf, t_two_sided_pvalue
from bazaarflow.operators.clean import clip_range


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_decimal_accepts_plain_numbers_only(spark):
    cases = {"3.0": 3.0, "-2": -2.0, ".2": 0.2, "1e1": 10.0, " 4": 4.0, "4\t": 4.0,
             "　7　": 7.0, "+5": 5.0, "3.": 3.0, "two": None, "12,500": None, "10%": None,
             "N/A": None, "NaN": None, "": None, "Infinity": None, "1e": None, None: None}
    df = _one_col(spark, list(cases)).select("s", parse_decimal("s").alias("v"))
    got = {r["s"]: r["v"] for r in df.collect()}
    assert got == cases


def test_parse_iso_date_needs_exact_real_day(spark):
    cases = {"2025-03-04": dt.date(2025, 3, 4), "2025-02-30": None, "2025/03/04": None,
             " 2025-03-04": None, "2025-03-04 10:00": None, "2025-3-4": None, "TBD": None,
             "2024-02-29": dt.date(2024, 2, 29), None: None}
    df = _one_col(spark, list(cases)).select("s", parse_iso_date("s").alias("d"))
    assert {r["s"]: r["d"] for r in df.collect()} == cases


def test_unicode_whitespace_helpers(spark):
    df = _one_col(spark, [" SNACKS ", "Toys\t", "　x　", "   ", "", None]).select(
        "s", strip_ws("s").alias("t"), normalize_lower("s").alias("n"), is_blank("s").alias("b"))
    got = {r["s"]: (r["t"], r["n"], r["b"]) for r in df.collect()}
    assert got[" SNACKS "] == ("SNACKS", "snacks", False)
    assert got["Toys\t"] == ("Toys", "toys", False)
    assert got["　x　"] == ("x", "x", False)
    assert got["   "] == ("", "", True)
    assert got[""] == ("", "", True)
    assert got[None] == (None, None, None)


def test_round_half_even_scales_first(spark):
    df = _one_col(spark, [1.015, 2.5, 3.5, -2.5, 0.125, None], "x double").select(
        "x", round_half_even("x", 2).alias("r2"), round_half_even("x").alias("r0"))
    got = {r["x"]: (r["r2"], r["r0"]) for r in df.collect()}
    assert got[1.015][0] == 1.01
    assert got[2.5][1] == 2.0 and got[3.5][1] == 4.0 and got[-2.5][1] == -2.0
    assert got[0.125][0] == 0.12
    assert got[None] == (None, None)


def test_clip_keeps_null_and_percent_change(spark):
    df = spark.createDataFrame([(None, 120.0, 100.0), (5.0, 120.0, 0.0), (-1.0, 0.0, None)],
                               "v double, cur double, prev double")
    rows = df.select(clip_range("v", 0.0, 1.0).alias("c"),
                     percent_change("cur", "prev").alias("p")).collect()
    assert [r["c"] for r in rows] == [None, 1.0, 0.0]
    assert rows[0]["p"] == pytest.approx(20.0) and rows[1]["p"] is None and rows[2]["p"] is None


def test_date_display(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),), (None,)], "d date")
    assert [r[0] for r in df.select(date_display("d")).collect()] == ["2025-01-02", "Unknown"]


def test_chi2_tail_matches_closed_form():
    # With 2 degrees of freedom the upper tail is exp(-x / 2).
    for x in (0.5, 3.0, 50.0, 321.7993, 1200.0):
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)
    # One degree of freedom: erfc(sqrt(x / 2)).
    for x in (0.1, 3.841458820694124, 20.0):
        assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)
    assert chi2_sf(0.0, 3) == 1.0


def test_t_tail_matches_closed_forms():
    # One degree of freedom is the Cauchy law: 2 * (1/2 - atan(t) / pi).
    for t in (0.3, 2.0, 1e3, 1e8):
        assert t_two_sided_pvalue(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-9)
    # Two degrees of freedom: 1 - |t| / sqrt(2 + t^2).
    for t in (0.5, 4.0, 300.0):
        want = 1 - abs(t) / math.sqrt(2 + t * t)
        assert t_two_sided_pvalue(t, 2) == pytest.approx(want, rel=1e-7)
    # Huge degrees of freedom approach the normal law.
    assert t_two_sided_pvalue(1.959963984540054, 1e7) == pytest.approx(0.05, rel=1e-5)
    assert t_two_sided_pvalue(0.0, 10) == 1.0
    assert t_two_sided_pvalue(float("nan"), 10) is None


def test_far_tails_stay_positive_and_accurate():
    # Normal-approximation check deep in the tail: P(|Z| > 30) ~ 4.9e-198.
    p = t_two_sided_pvalue(30.0, 1e9)
    assert p == pytest.approx(math.erfc(30 / math.sqrt(2)), rel=1e-4)
    assert chi2_sf(1300.0, 2) == pytest.approx(math.exp(-650.0), rel=1e-9)


def test_tail_udfs_run_in_spark(spark):
    from bazaarflow.functions import chi2_sf_col, t_two_sided_pvalue_col
    df = spark.createDataFrame([(321.7993, 2, 9.3889, 1000.0)], "x double, k int, t double, d double")
    row = df.select(chi2_sf_col("x", "k").alias("c"), t_two_sided_pvalue_col("t", "d").alias("p")).first()
    assert row["c"] == pytest.approx(1.3248596e-70, rel=1e-6)
    assert row["p"] == pytest.approx(t_two_sided_pvalue(9.3889, 1000.0), rel=1e-12)
