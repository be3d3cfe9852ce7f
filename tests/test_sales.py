"""Order cleanings and reports on small made-up exports, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaarflow.plans import health, sales, sales_sql
from bazaarflow.session import run_dir
from bazaarflow.sources import read_csv_text
from tests.conftest import assert_same_rows, duck

COLS = "order_id string, order_date string, region string, category string, " \
       "quantity string, unit_price string, discount string"


def _orders(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_strict_drops_incomplete_and_uses_global_median(spark):
    rows = [("A", "2025-01-01", "R", "X", "1", "100", "0"),
            ("B", "2025-01-01", "R", "Y", "1", None, "0"),     # Y has no price: global median
            ("C", "bad", "R", "X", "1", "300", "0"),           # dropped after the medians
            ("D", "2025-01-02", "R", None, "0", "50", "0")]    # quantity 0 -> dropped
    got = {r.order_id: r for r in sales.clean_strict(_orders(spark, rows)).collect()}
    assert set(got) == {"A", "B"}
    # category X median over all rows before the drop is (100 + 300) / 2; global median of
    # the filled column [100, 300, 50] is 100.
    assert got["B"].unit_price == 100.0


def test_required_columns_are_named(spark):
    df = _orders(spark, [("A", "2025-01-01", "R", "X", "1", "1", "0")]).drop("discount", "region")
    with pytest.raises(ValueError, match="discount, region"):
        sales.clean_strict(df)


def test_full_cleaning_rounds_after_capping(spark):
    # Made-up quantities whose upper fence is 15.5: a capped 1000 becomes 16.
    qty = ["1", "2", "3", "4", "5", "6", "8", "9", "1000"]
    rows = [(f"O{i}", "2025-01-01", " ", "X", q, "10", None) for i, q in enumerate(qty)]
    full = sales.clean_full(_orders(spark, rows))
    got = {r.order_id: r for r in full.collect()}
    assert got["O8"].quantity == 16 and got["O8"].quantity_before_winsor == 1000.0
    assert got["O0"].region == "Unknown" and got["O0"].discount == 0.0
    assert got["O8"].sales_amount == 160.0
    changed = sales.changed_by_capping(_orders(spark, rows)).collect()
    assert [(r.order_id, r.quantity_after) for r in changed] == [("O8", 15.5)]


def test_null_category_gets_no_median(spark):
    rows = [("A", "2025-01-01", "R", None, None, None, None),
            ("B", "2025-01-01", "R", "X", "2", "10", None)]
    got = {r.order_id: r for r in sales.clean_full(_orders(spark, rows)).collect()}
    assert got["A"].quantity is None and got["A"].unit_price is None
    assert got["A"].order_date_display == "2025-01-01"


def test_pivot_margins_equal_cell_sums(spark, sf001):
    pivot = {(r.region, r.category): r.total_sales for r in sales.sales_pivot(spark, sf001).collect()}
    regions = {r for r, c in pivot if r != "Total"}
    cats = {c for r, c in pivot if c != "Total"}
    assert len(pivot) == (len(regions) + 1) * (len(cats) + 1)
    for c in cats:
        assert pivot[("Total", c)] == pytest.approx(sum(pivot[(r, c)] for r in regions), abs=0.011)
    summary = sales.region_category_summary(spark, sf001).agg(F.sum("total_sales")).first()[0]
    assert pivot[("Total", "Total")] == pytest.approx(summary, abs=0.5)


def test_lookup_fails_on_repeated_codes(spark, sf001):
    codes = spark.read.parquet(f"{sf001}/category_codes.parquet")
    twice = codes.unionByName(codes.limit(1))
    with pytest.raises(ValueError, match="repeats"):
        sales.summarize_category_groups(sales.sales_clean_full(spark, sf001), twice)


def test_lookup_match_law(spark, sf001):
    m = sales.category_lookup_match(spark, sf001).first()
    assert m.matched_rows + m.unmatched_rows == sales.sales_clean_full(spark, sf001).count()


def test_briefing_formats_signed_percentages(spark, sf001):
    lines = [r.sentence for r in health.briefing(spark, sf001).orderBy("line").collect()]
    assert lines[0].startswith("Sales over the last 30 days ")
    assert lines[1].startswith("Best category: ") and "(+" in lines[1] or "(-" in lines[1]
    pct = health.period_change(spark, sf001).first().change_pct
    assert f"{abs(pct):.1f}%" in lines[0]


def test_sales_health_snapshot_keeps_runs(spark, sf001):
    out = run_dir(spark, "test-health")
    first = health.sales_health(spark, sf001, out, stamp="20250101_000000").first()
    health.sales_health(spark, sf001, out, stamp="20250102_000000")
    stamps = {r.run_ts for r in spark.read.parquet(f"{out}/summary").select("run_ts").collect()}
    assert stamps == {"20250101_000000", "20250102_000000"}
    assert first.status == health.health_status(spark, sf001).first().status
    assert first.current_end == dt.date(2025, 6, 30)


def test_empty_cleaned_table_fails(spark, tmp_path):
    rows = [("A", "bad-date", "R", "X", "1", "100", "0")]
    path = str(tmp_path / "orders")
    _orders(spark, rows).write.parquet(f"{path}/shop_orders.parquet")
    with pytest.raises(ValueError, match="no orders"):
        health.sales_health(spark, path, str(tmp_path / "out"))


def test_report_sections_and_round_trip(spark, sf001):
    out = run_dir(spark, "test-report")
    report = sales.sales_report(spark, sf001, out, stamp="20250101_000000")
    sections = {r.section for r in report.collect()}
    assert sections == {"kpi", "category", "top_region"}
    kpi = report.filter("section = 'kpi'").first()
    assert kpi.orders == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
    rt = sales.verify_round_trip(spark, sf001, run_dir(spark, "test-rt")).first()
    assert rt.matches and rt.columns_read == 13 and rt.rows_read == rt.rows_written


def _week_of_orders(spark):
    # Made up: prices 40 and 60 give a Kitchen median of 50; the undated order drops out.
    return _orders(spark, [
        ("k1", "2025-02-01", "Hilltop", "Kitchen", "3", "40", "0"),
        ("k2", "2025-02-04", "Hilltop", "Kitchen", "1", "60", "0.5"),
        ("k3", "2025-02-05", "", "Kitchen", "4", "0", "0.25"),
        ("g1", "2025-02-05", "Harbor", "Garden", "2", "500", None),
        ("g2", "TBD", "Harbor", "Garden", "2", "700", "0")])


def test_strict_cleaning_fills_from_the_category(spark):
    got = {r.order_id: (r.region, r.unit_price, r.sales_amount)
           for r in sales.clean_strict(_week_of_orders(spark)).collect()}
    assert got == {"k1": ("Hilltop", 40, 120), "k2": ("Hilltop", 60, 30), "k3": ("Unknown", 50, 150),
                   "g1": ("Harbor", 500, 1000)}


def test_periods_end_on_the_latest_order(spark):
    facts = health.health_facts(sales.clean_strict(_week_of_orders(spark)))
    period = health.period_totals(facts, days=3).first()
    assert (period.current_start, period.current_end) == (dt.date(2025, 2, 3), dt.date(2025, 2, 5))
    assert (period.current_sales, period.previous_sales) == (1180, 120)
    assert period.change_pct == pytest.approx(100 * 1060 / 120)
    daily = {r.order_date.day: (r.orders, r.sales) for r in health.daily_totals(facts).collect()}
    assert daily == {1: (1, 120), 4: (1, 30), 5: (2, 1150)}


def test_status_and_briefing_of_two_months(spark):
    # Made up: Kitchen doubles from one 30-day period to the next, Garden halves.
    start = dt.date(2025, 3, 1)
    sold = {"Kitchen": (10, 20), "Garden": (40, 20)}
    rows = [(f"{name}{day}", str(start + dt.timedelta(day)), "Harbor", name, "1", str(price[day // 30]), "0")
            for name, price in sold.items() for day in range(60)]
    facts = health.health_facts(sales.clean_strict(_orders(spark, rows)))
    period, odd_days = health.period_totals(facts), health.anomalies(health.with_zscore(health.daily_totals(facts)))
    assert (period.first().current_sales, period.first().previous_sales) == (1200, 1500)
    assert odd_days.count() == 0
    assert health.health_row(period, odd_days).first().status == "danger"
    lines = health.briefing_lines(period, health.movers(health.period_totals_by(facts, "category")), odd_days)
    told = [r.sentence for r in lines.orderBy("line").collect()]
    assert told == ["Sales over the last 30 days fell 20.0% against the previous period.",
                    "Best category: Kitchen (+100.0%).", "Weakest category: Garden (-50.0%)."]


def test_region_called_total_keeps_its_own_row(spark):
    rows = spark.createDataFrame([("Total", "Toys", 5.0), ("Harbor", "Toys", 10.0)],
                                 "region string, category string, sales_amount double")
    got = sorted(tuple(r) for r in sales.pivot_sales(rows).collect())
    assert got == [("Harbor", "Total", 10), ("Harbor", "Toys", 10), ("Total", "Total", 5),
                   ("Total", "Total", 15), ("Total", "Toys", 5), ("Total", "Toys", 15)]


def test_sketch_mode_keeps_rows_and_caps_inside_fences(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    approx = sales.clean_full(orders, approx_rank_error=0.001)
    assert approx.count() == orders.count()
    report = {r.column_name: r for r in sales.iqr_fence_report(sales.full_statistics(orders, 0.001)).collect()}
    got = approx.agg(F.max("unit_price"), F.min("unit_price")).first()
    assert report["unit_price"].lower_fence <= got[1] and got[0] <= report["unit_price"].upper_fence
    assert report["quantity"].remaining_count == 0


def test_full_cleaning_writes_what_the_tables_state(spark, sf001):
    out = run_dir(spark, "test-clean")
    sales.clean_sales_full(spark, sf001, out)
    read = lambda name: read_csv_text(spark, f"{out}/{name}", multi_line=True)
    for name, sql in {"sales_cleaned": sales_sql.SALES_CLEAN_FULL_SQL,
                      "sales_group_summary": sales_sql.REGION_CATEGORY_SUMMARY_SQL,
                      "sales_pivot": sales_sql.SALES_PIVOT_SQL,
                      "category_group_summary": sales_sql.CATEGORY_GROUP_SUMMARY_SQL}.items():
        want = duck(sf001).execute(sql)
        columns = [d[0] for d in want.description]
        types = {d[0]: "double" if str(d[1]) in ("DOUBLE", "BIGINT", "INTEGER", "HUGEINT") else "string"
                 for d in want.description}
        written = read(name)
        assert written.columns == columns
        as_written = written.select(*(F.nullif(F.col(c), F.lit("")).cast(types[c]).alias(c) for c in columns))
        text = ", ".join(f"nullif({c}::VARCHAR, '') AS {c}" if types[c] == "string" else f"{c}::DOUBLE AS {c}" for c in columns)
        assert_same_rows(as_written, f"SELECT {text} FROM ({sql.rstrip().rstrip(';')})", sf001)
