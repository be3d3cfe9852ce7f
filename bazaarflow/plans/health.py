"""Sales health analysis over the strictly cleaned orders.

The daily series has one row per observed date, so it is small whatever
the order volume: the per-day aggregate is the only shuffle over order
rows, and every later step (z-scores, ranks, scaling) works on days.
Whole-series statistics are scalar subqueries evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.functions import percent_change, round_half_even
from bazaarflow.plans.sales import clean_strict
from bazaarflow.session import run_dir, stored
from bazaarflow.sources import read_table, run_stamp, write_snapshot

PERIOD_DAYS = 30
Z_LIMIT = 2.0
MAX_SENTENCES = 3


# ---------------------------------------------------------------- daily series

def health_facts(strict: DataFrame) -> DataFrame:
    """Orders and sales per date, region, category and discount, from which every report follows."""
    return strict.groupBy("order_date", "region", "category", "discount").agg(
        F.count("*").alias("orders"), F.sum("sales_amount").alias("sales_amount"))


def daily_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("sales_amount").alias("sales"))


def with_zscore(daily: DataFrame) -> DataFrame:
    """z = (sales - mean) / sample std over all days; 0 when std is 0 or undefined."""
    stats = daily.agg(F.avg("sales").alias("m"), F.stddev_samp("sales").alias("s"))
    mean, std = stats.select("m").scalar(), stats.select("s").scalar()
    z = F.when(std.isNotNull() & (std > 0), (F.col("sales") - mean) / std).otherwise(F.lit(0.0))
    return daily.withColumn("z_score", z)


def anomalies(zscored: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    return (zscored.filter(F.abs("z_score") >= z_limit)
            .select("order_date", "sales", "z_score",
                    F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("direction")))


def trend(zscored: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Chart-ready series: position in [0, 1], min-max scaled sales, anomaly flag.

    The row-number window has no partition key; it runs over the daily
    series, whose size is the number of distinct dates.
    """
    stats = zscored.agg(F.count(F.lit(1)).alias("n"), F.min("sales").alias("lo"),
                        F.max("sales").alias("hi"))
    n, lo, hi = (stats.select(c).scalar() for c in ("n", "lo", "hi"))
    span = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    i = (F.row_number().over(Window.orderBy("order_date")) - 1).cast("double")
    return zscored.select(
        "order_date",
        (i / F.greatest(n - 1, F.lit(1)).cast("double")).alias("position"),
        "sales",
        ((F.col("sales") - lo) / span).alias("scaled"),
        (F.abs("z_score") >= z_limit).alias("is_anomaly"))


# ---------------------------------------------------------------- periods

def _latest(facts: DataFrame) -> Column:
    return facts.agg(F.max("order_date")).scalar()


def _period_flags(facts: DataFrame, days: int):
    latest = _latest(facts)
    d = F.col("order_date")
    cur = (d >= F.date_sub(latest, days - 1)) & (d <= latest)
    prev = (d >= F.date_sub(latest, 2 * days - 1)) & (d <= F.date_sub(latest, days))
    return latest, cur, prev


def period_totals(facts: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    latest, cur, prev = _period_flags(facts, days)
    sums = facts.agg(
        F.coalesce(F.sum(F.when(cur, F.col("sales_amount"))), F.lit(0.0)).alias("current_sales"),
        F.coalesce(F.sum(F.when(prev, F.col("sales_amount"))), F.lit(0.0)).alias("previous_sales"))
    return sums.select(
        F.date_sub(latest, days - 1).alias("current_start"), latest.alias("current_end"),
        F.date_sub(latest, 2 * days - 1).alias("previous_start"),
        F.date_sub(latest, days).alias("previous_end"),
        "current_sales", "previous_sales",
        percent_change("current_sales", "previous_sales").alias("change_pct"))


def period_totals_by(facts: DataFrame, key: str, days: int = PERIOD_DAYS) -> DataFrame:
    """Per key seen in either period: both sums (0 when absent) and the change."""
    latest, cur, prev = _period_flags(facts, days)
    in_window = facts.filter(cur | prev)
    sums = in_window.groupBy(key).agg(
        F.coalesce(F.sum(F.when(cur, F.col("sales_amount"))), F.lit(0.0)).alias("current_sales"),
        F.coalesce(F.sum(F.when(prev, F.col("sales_amount"))), F.lit(0.0)).alias("previous_sales"))
    return sums.withColumn("change_pct", percent_change("current_sales", "previous_sales"))


def movers(by_category: DataFrame) -> DataFrame:
    """Best and worst category by change; ties to higher current sales, then smaller name."""
    defined = by_category.filter(F.col("change_pct").isNotNull())
    cols = ["category", "change_pct", "current_sales"]
    best = defined.orderBy(F.desc("change_pct"), F.desc("current_sales"), F.asc("category")).limit(1)
    worst = defined.orderBy(F.asc("change_pct"), F.desc("current_sales"), F.asc("category")).limit(1)
    return (best.select(F.lit("best").alias("role"), *cols)
            .unionByName(worst.select(F.lit("worst").alias("role"), *cols)))


def status_of(change_pct: Column, anomaly_count: Column) -> Column:
    danger = (change_pct <= -20) | (anomaly_count >= 3)
    warning = (change_pct < 0) | (anomaly_count >= 1)
    return (F.when(F.coalesce(danger, F.lit(False)), "danger")
            .when(F.coalesce(warning, F.lit(False)), "warning").otherwise("normal"))


def health_row(period: DataFrame, anomaly_days: DataFrame) -> DataFrame:
    count = anomaly_days.agg(F.count(F.lit(1))).scalar()
    return period.select(
        status_of(F.col("change_pct"), count).alias("status"), "change_pct",
        count.alias("anomaly_count"))


def _pct_text(value: Column, signed: bool) -> Column:
    digits = F.format_string("%.1f", round_half_even(F.abs(value), 1))
    if not signed:
        return digits
    return F.concat(F.when(value >= 0, F.lit("+")).otherwise(F.lit("-")), digits)


def briefing_lines(period: DataFrame, mover_rows: DataFrame, anomaly_days: DataFrame,
                   max_sentences: int = MAX_SENTENCES, days: int = PERIOD_DAYS) -> DataFrame:
    """Numbered plain-English sentences on overall change, movers and anomalies."""
    change = period.select("change_pct").scalar()
    best = mover_rows.filter(F.col("role") == "best")
    worst = mover_rows.filter(F.col("role") == "worst")
    best_cat, best_pct = best.select("category").scalar(), best.select("change_pct").scalar()
    worst_cat, worst_pct = worst.select("category").scalar(), worst.select("change_pct").scalar()
    k = anomaly_days.agg(F.count(F.lit(1))).scalar()
    overall = F.when(change.isNull(),
                     F.lit("Overall change is undefined: the previous period has no sales.")
                     ).otherwise(F.concat(
                         F.lit(f"Sales over the last {days} days "),
                         F.when(change < 0, "fell").otherwise("rose"),
                         F.lit(" "), _pct_text(change, False),
                         F.lit("% against the previous period.")))
    best_s = F.when(best_cat.isNotNull(), F.concat(
        F.lit("Best category: "), best_cat, F.lit(" ("), _pct_text(best_pct, True), F.lit("%).")))
    worst_s = F.when(worst_cat.isNotNull() & ~worst_cat.eqNullSafe(best_cat), F.concat(
        F.lit("Weakest category: "), worst_cat, F.lit(" ("), _pct_text(worst_pct, True), F.lit("%).")))
    anomaly_s = F.when(k == 0, F.lit("No anomalous sales days found.")).otherwise(
        F.concat(k.cast("string"), F.lit(" anomalous sales days found.")))
    sentences = F.slice(F.array_compact(F.array(overall, best_s, worst_s, anomaly_s)), 1, max_sentences)
    one = period.sparkSession.range(1).select(sentences.alias("s"))
    return one.select(F.posexplode("s").alias("pos", "sentence")).select(
        (F.col("pos") + 1).cast("int").alias("line"), "sentence")


def discount_groups(facts: DataFrame) -> DataFrame:
    label = F.concat(round_half_even(F.col("discount") * 100).cast("long").cast("string"), F.lit("%"))
    return facts.groupBy(label.alias("discount_group")).agg(
        F.sum("orders").alias("orders"),
        (F.sum("sales_amount") / F.sum("orders")).alias("average_sales"),
        F.sum("sales_amount").alias("total_sales"))


def health_summary(facts: DataFrame, period: DataFrame, status: DataFrame) -> DataFrame:
    totals = facts.agg(F.sum("orders").alias("orders"), F.sum("sales_amount").alias("total_sales"),
                       (F.sum("sales_amount") / F.sum("orders")).alias("average_order"))
    p = {c: period.select(c).scalar() for c in period.columns}
    s = {c: status.select(c).scalar() for c in ("anomaly_count", "status")}
    return totals.select("orders", "total_sales", "average_order",
                         *[p[c].alias(c) for c in period.columns],
                         s["anomaly_count"].alias("anomaly_count"), s["status"].alias("status"))


# ---------------------------------------------------------------- jobs over a table folder

def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strictly cleaned orders, aggregated once for all reports and stored."""
    return stored(health_facts(clean_strict(read_table(spark, tables_dir, "shop_orders"))), "health-facts")


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and sales per order date (strict cleaning); days without orders are absent."""
    return daily_totals(_facts(spark, tables_dir))


def daily_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's sales with its z-score against all days."""
    return with_zscore(daily_totals(_facts(spark, tables_dir))).select("order_date", "sales", "z_score")


def daily_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days at least two standard deviations from the mean, as spike or drop."""
    return anomalies(with_zscore(daily_totals(_facts(spark, tables_dir))))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily series for a trend chart: position, min-max scaled sales, anomaly flag."""
    return trend(with_zscore(daily_totals(_facts(spark, tables_dir))))


def period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the latest 30 days against the 30 before, with bounds and percent change."""
    return period_totals(_facts(spark, tables_dir))


def period_change_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current against previous 30-day sales per category."""
    return period_totals_by(_facts(spark, tables_dir), "category")


def period_change_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current against previous 30-day sales per region."""
    return period_totals_by(_facts(spark, tables_dir), "region")


def best_worst_mover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categories with the highest and the lowest defined period change."""
    return movers(period_totals_by(_facts(spark, tables_dir), "category"))


def health_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """danger, warning or normal from the period change and the anomaly count."""
    facts = _facts(spark, tables_dir)
    return health_row(period_totals(facts), anomalies(with_zscore(daily_totals(facts))))


def briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three numbered briefing sentences on change, movers and anomalies."""
    facts = _facts(spark, tables_dir)
    return briefing_lines(period_totals(facts), movers(period_totals_by(facts, "category")),
                          anomalies(with_zscore(daily_totals(facts))))


def discount_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, mean and total sales per whole-percent discount level."""
    return discount_groups(_facts(spark, tables_dir))


def sales_health(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 stamp: str | None = None, days: int = PERIOD_DAYS, z_limit: float = Z_LIMIT,
                 max_sentences: int = MAX_SENTENCES) -> DataFrame:
    """The whole health check, written as one stamped snapshot; returns the summary row.

    ``days`` is the comparison period, ``z_limit`` the anomaly threshold
    and ``max_sentences`` the briefing length.  All reports
    read one stored aggregate of the cleaned orders.
    """
    facts = _facts(spark, tables_dir)
    if facts.isEmpty():
        raise ValueError("no orders left after strict cleaning")
    daily = stored(with_zscore(daily_totals(facts)), "daily")
    anomaly_days = anomalies(daily, z_limit)
    period = period_totals(facts, days)
    by_category = period_totals_by(facts, "category", days)
    mover_rows = movers(by_category)
    status = health_row(period, anomaly_days)
    summary = health_summary(facts, period, status)
    tables = {
        "summary": summary,
        "daily": daily,
        "anomalies": anomaly_days,
        "category_change": by_category,
        "region_change": period_totals_by(facts, "region", days),
        "movers": mover_rows,
        "discount_effect": discount_groups(facts),
        "trend": trend(daily, z_limit),
        "briefing": briefing_lines(period, mover_rows, anomaly_days, max_sentences, days),
    }
    stamp = stamp or run_stamp()
    paths = write_snapshot(tables, out_dir or run_dir(spark, "sales_health"), stamp)
    return spark.read.parquet(paths["summary"]).filter(F.col("run_ts") == stamp).drop("run_ts")
