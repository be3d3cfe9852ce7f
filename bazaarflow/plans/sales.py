"""Order-export jobs: parsing, three cleaning profiles and their reports.

The export keeps every business field as text.  Three cleanings serve
three consumers and deliberately differ:

* light  (sales report): parse numbers, fill prices by category median,
  default discount and region;
* strict (health analysis): also drop incomplete rows, clamp discounts and
  fill prices twice (category, then whole column);
* full   (cleaned export): also fill quantities, cap outliers at the Tukey
  fences, round, and derive display and calendar columns.

Group medians are one grouped aggregate joined back; whole-table
statistics (quartiles, global medians) are scalar subqueries.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.functions import (
    date_display, is_blank, parse_decimal, parse_iso_date, round_half_even,
)
from bazaarflow.operators.clean import (
    clip_range, fill_global_median, fill_group_median, null_non_positive,
)
from bazaarflow.operators.profile import profile_nulls as _profile_nulls
from bazaarflow.operators.profile import profile_numeric as _profile_numeric
from bazaarflow.operators.profile import profile_schema as _profile_schema
from bazaarflow.operators.profile import value_counts
from bazaarflow.operators.quantiles import approx_quantile, quantiles_by
from bazaarflow.operators.relational import (
    lookup_join, measured, pivot_complete, require_unique_keys, top_k,
)
from bazaarflow.operators.validate import (
    FieldCheck, collect_errors, missing_columns, require_columns,
)
from bazaarflow.session import run_dir, stored
from bazaarflow.sources import (
    read_back_counts, read_csv_text, read_table, run_stamp, write_csv_with_bom, write_snapshot,
)

REQUIRED_COLUMNS = ["order_id", "order_date", "region", "category", "quantity",
                    "unit_price", "discount"]
NUMERIC_COLUMNS = ["quantity", "unit_price", "discount"]
FULL_COLUMNS = ["order_id", "order_date", "order_date_display", "region", "category",
                "quantity", "unit_price", "discount", "quantity_before_winsor",
                "unit_price_before_winsor", "sales_amount", "order_year", "order_month"]
UNKNOWN = "Unknown"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def _amount(q="quantity", p="unit_price", d="discount"):
    return F.col(q) * F.col(p) * (F.lit(1.0) - F.col(d))


def _cents(col):
    """A 2-decimal money column as exact integer cents (order-free sums)."""
    return F.rint(F.col(col) * F.lit(100.0)).cast("long")


# ---------------------------------------------------------------- parsing

def parse_orders(orders: DataFrame) -> DataFrame:
    """Dates and numbers parsed from text; unparseable values become null."""
    return orders.select(
        "order_id",
        parse_iso_date("order_date").alias("order_date"),
        "region", "category",
        *[parse_decimal(c).alias(c) for c in NUMERIC_COLUMNS],
    )


def region_or_unknown(blank_counts_as_missing: bool):
    region = F.col("region")
    missing = region.isNull() | (is_blank(region) if blank_counts_as_missing else (region == ""))
    return F.when(missing, F.lit(UNKNOWN)).otherwise(region)


# ---------------------------------------------------------------- cleanings

def clean_light(orders: DataFrame, approx_rank_error: float | None = None) -> DataFrame:
    """Light cleaning: numbers parsed, price filled by category median, defaults.

    Medians are exact unless ``approx_rank_error`` is given (here and in the
    other cleanings), for exports whose prices take very many values.
    """
    df = orders.select(
        "order_id", "order_date", "region", "category",
        *[parse_decimal(c).alias(c) for c in NUMERIC_COLUMNS],
    ).withColumns({
        "discount": F.coalesce(F.col("discount"), F.lit(0.0)),
        "unit_price": null_non_positive("unit_price"),
    })
    df = fill_group_median(df, "unit_price", "category", approx_rank_error=approx_rank_error)
    return df.select(
        "order_id", "order_date", region_or_unknown(False).alias("region"), "category",
        "quantity", "unit_price", "discount", _amount().alias("sales_amount"))


def clean_strict(orders: DataFrame, approx_rank_error: float | None = None) -> DataFrame:
    """Strict cleaning: incomplete rows dropped, prices filled twice, amounts added."""
    require_columns(orders, REQUIRED_COLUMNS)
    df = parse_orders(orders).withColumns({
        "quantity": null_non_positive("quantity"),
        "unit_price": null_non_positive("unit_price"),
        "discount": clip_range(F.coalesce(F.col("discount"), F.lit(0.0)), 0.0, 1.0),
        "region": region_or_unknown(False),
        "category": F.coalesce(F.col("category"), F.lit(UNKNOWN)),
    })
    df = fill_group_median(df, "unit_price", "category", approx_rank_error=approx_rank_error)
    df = fill_global_median(df, "unit_price", approx_rank_error)
    df = df.dropna(subset=["order_date", "quantity", "unit_price"])
    return df.select("order_id", "order_date", "region", "category", "quantity",
                     "unit_price", "discount", _amount().alias("sales_amount"))


class CleaningStatistics(NamedTuple):
    """What the full cleaning fills gaps with and where it caps outliers."""
    medians: DataFrame  # of quantity and unit_price per category
    filled: DataFrame  # every value with gaps filled: name, value, n
    fences: dict[str, dict[str, Column]]  # q1, q3, lower and upper per column


def full_statistics(orders: DataFrame, approx_rank_error: float | None = None, k: float = 1.5) -> CleaningStatistics:
    """Category medians and Tukey fences of the full cleaning, from one pass over the orders.

    Values are counted per category, gaps included.  The counts give the
    medians; each gap then counts as its category's median, which gives the
    quartiles.  With ``approx_rank_error`` values are not counted but sketched,
    which takes a second pass.
    """
    number = {"quantity": parse_decimal("quantity"), "unit_price": null_non_positive(parse_decimal("unit_price"))}
    values = orders.select("category", F.inline(F.array(*(
        F.struct(F.lit(c).alias("name"), v.alias("value")) for c, v in number.items()))))
    if approx_rank_error is None:
        counts = stored(values.groupBy("category", "name", "value").agg(F.count("*").alias("n")), "value-counts")
        quantile = lambda v, p: F.percentile(v, F.lit(p), F.col("n"))
    else:
        counts = values.withColumn("n", F.lit(1))
        quantile = lambda v, p: approx_quantile(v, p, approx_rank_error)
    of = lambda c, v: F.when(F.col("name") == c, F.col(v))
    medians = measured(counts.where("category IS NOT NULL").groupBy("category").agg(
        *(quantile(of(c, "value"), 0.5).alias(f"median_{c}") for c in number)))
    filled = (counts.join(medians, "category", "left")
              .select("name", F.coalesce("value", *(of(c, f"median_{c}") for c in number)).alias("value"), "n")
              .where("value IS NOT NULL"))
    quartiles = measured(filled.agg(*(quantile(of(c, "value"), p).alias(f"{c}_{q}")
                                      for c in number for q, p in (("q1", 0.25), ("q3", 0.75)))))
    fences = {}
    for c in number:
        q1, q3 = (quartiles.select(f"{c}_{q}").scalar() for q in ("q1", "q3"))
        fences[c] = {"q1": q1, "q3": q3, "lower": q1 - k * (q3 - q1), "upper": q3 + k * (q3 - q1)}
    return CleaningStatistics(medians, filled, fences)


def impute_full(orders: DataFrame, statistics: CleaningStatistics) -> DataFrame:
    """Full cleaning up to (not including) outlier capping."""
    df = (parse_orders(orders).withColumn("unit_price", null_non_positive("unit_price"))
          .join(statistics.medians, "category", "left"))
    filled = {c: F.coalesce(c, f"median_{c}") for c in statistics.fences}
    return df.withColumns({
        **filled, **{f"{c}_before_winsor": value for c, value in filled.items()},
        "region": region_or_unknown(True),
        "discount": F.coalesce(F.col("discount"), F.lit(0.0)),
    }).drop(*(f"median_{c}" for c in filled))


def clean_full(orders: DataFrame, approx_rank_error: float | None = None) -> DataFrame:
    """Full cleaning: impute, cap quantity and price at the fences, round, derive."""
    statistics = full_statistics(orders, approx_rank_error)
    capped = impute_full(orders, statistics).withColumns(
        {c: clip_range(c, f["lower"], f["upper"]) for c, f in statistics.fences.items()})
    rounded = capped.withColumn("quantity", round_half_even("quantity").cast("long"))
    return rounded.select(
        "order_id", "order_date", date_display("order_date").alias("order_date_display"),
        "region", "category", "quantity", "unit_price", "discount",
        "quantity_before_winsor", "unit_price_before_winsor",
        round_half_even(_amount(), 2).alias("sales_amount"),
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
    )


# ---------------------------------------------------------------- full-cleaning reports

def summarize_region_category(full: DataFrame) -> DataFrame:
    return (full.filter(F.col("category").isNotNull())
            .groupBy("region", "category")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
                 round_half_even(F.avg("unit_price"), 2).alias("average_unit_price"),
                 round_half_even(F.avg("discount"), 4).alias("average_discount"),
                 (F.coalesce(F.sum(_cents("sales_amount")), F.lit(0)) / F.lit(100.0)).alias("total_sales")))


def _sales_cells(full: DataFrame) -> DataFrame:
    """Sales of each region and category that occur together, and of each alone.

    Flags keep a margin apart from a region or category of the same name.
    """
    return (full.filter(F.col("category").isNotNull())
            .cube("region", "category")
            .agg(F.coalesce(F.sum(_cents("sales_amount")), F.lit(0)).alias("cents"),
                 F.grouping("region").alias("gr"), F.grouping("category").alias("gc"))
            .select(F.struct("gr", "region").alias("rows"), F.struct("gc", "category").alias("columns"), "cents"))


def _named_cells(cells: DataFrame, total_label: str) -> DataFrame:
    named = lambda flag, name: F.when(F.col(flag) == 1, total_label).otherwise(F.col(name))
    return cells.select(named("rows.gr", "rows.region").alias("region"),
                        named("columns.gc", "columns.category").alias("category"),
                        (F.col("cents") / F.lit(100.0)).alias("total_sales"))


def pivot_sales(full: DataFrame, total_label: str = "Total") -> DataFrame:
    """Region x category sales with margins, in long form, zero for absent pairs."""
    return _named_cells(pivot_complete(_sales_cells(full), "rows", "columns", "cents", "cents", fill=0), total_label)


def sales_by_pair(full: DataFrame, total_label: str = "Total") -> DataFrame:
    """As the pivot, without absent pairs: it grows with the pairs sold, not with regions times categories."""
    return _named_cells(_sales_cells(full), total_label)


def _codes(codes: DataFrame) -> DataFrame:
    return codes.select("category", "category_group")


def summarize_category_groups(full: DataFrame, codes: DataFrame) -> DataFrame:
    joined = lookup_join(full, _codes(codes), "category", how="inner")
    return (joined.groupBy("category_group")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
                 (F.coalesce(F.sum(_cents("sales_amount")), F.lit(0)) / F.lit(100.0)).alias("total_sales")))


def lookup_match_counts(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows that find their category in the code table, and those that do not."""
    marked = _codes(codes).select("category", F.lit(True).alias("__found"))
    joined = lookup_join(orders.select("category"), marked, "category", how="left")
    return joined.agg(F.count_if(F.col("__found").isNotNull()).alias("matched_rows"),
                      F.count_if(F.col("__found").isNull()).alias("unmatched_rows"))


def iqr_fence_report(statistics: CleaningStatistics, with_remaining: bool = True) -> DataFrame:
    """Fences of quantity and price before capping, with the number of values outside them."""
    rows = []
    for name, f in statistics.fences.items():
        outside = lambda v: F.coalesce(F.sum(F.when(
            (F.col("name") == name) & ((v < f["lower"]) | (v > f["upper"])), F.col("n"))), F.lit(0)).cast("long")
        value = F.col("value")
        fields = [F.lit(name).alias("column_name"), f["q1"].alias("q1"), f["q3"].alias("q3"),
                  f["lower"].alias("lower_fence"), f["upper"].alias("upper_fence"),
                  outside(value).alias("outlier_count")]
        if with_remaining:
            fields.append(outside(clip_range(value, f["lower"], f["upper"])).alias("remaining_count"))
        rows.append(F.struct(*fields))
    return statistics.filled.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("s")).select("s.*")


def changed_by_capping(orders: DataFrame) -> DataFrame:
    """Rows whose quantity or price the capping changed, before and after."""
    statistics = full_statistics(orders)
    imputed = impute_full(orders, statistics)
    capped = imputed.select("order_id", *(
        column for c, f in statistics.fences.items()
        for column in (F.col(c).alias(f"{c}_before"), clip_range(c, f["lower"], f["upper"]).alias(f"{c}_after"))))
    return capped.filter(~F.col("quantity_before").eqNullSafe(F.col("quantity_after"))
                         | ~F.col("unit_price_before").eqNullSafe(F.col("unit_price_after")))


# ---------------------------------------------------------------- light-cleaning reports

def sales_facts(light: DataFrame) -> DataFrame:
    """Sums per region and category, from which every light report follows."""
    return light.groupBy("region", "category").agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"), F.count("sales_amount").alias("priced"))


def summarize_categories(facts: DataFrame) -> DataFrame:
    return (facts.filter(F.col("category").isNotNull()).groupBy("category")
            .agg(F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
                 round_half_even(F.coalesce(F.sum("sales_amount"), F.lit(0.0)), 2).alias("sales")))


def kpis(facts: DataFrame) -> DataFrame:
    return facts.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).cast("long").alias("total_quantity"),
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("total_sales"),
        F.try_divide(F.sum("sales_amount"), F.sum("priced")).alias("average_order"))


def best_regions(facts: DataFrame, n: int = 5) -> DataFrame:
    by_region = facts.groupBy("region").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("sales"))
    ranked = top_k(by_region, [F.desc("sales"), F.asc("region")], n)
    return ranked.select("rank", "region", "sales")


def report_table(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """The sales report as one long table: kpi, category and top_region sections."""
    k = kpis(facts).select(
        F.lit("kpi").alias("section"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("int").alias("rank"), "orders",
        F.col("total_quantity").cast("double").alias("quantity"),
        F.col("total_sales").alias("sales"), "average_order")
    c = summarize_categories(facts).select(
        F.lit("category").alias("section"), F.col("category").alias("key"),
        F.lit(None).cast("int").alias("rank"), "orders", "quantity", "sales",
        F.lit(None).cast("double").alias("average_order"))
    r = best_regions(facts, top_n).select(
        F.lit("top_region").alias("section"), F.col("region").alias("key"), "rank",
        F.lit(None).cast("long").alias("orders"), F.lit(None).cast("double").alias("quantity"),
        "sales", F.lit(None).cast("double").alias("average_order"))
    return k.unionByName(c).unionByName(r)


# ---------------------------------------------------------------- profiles of the parsed export

def typed_checks(typed: DataFrame) -> DataFrame:
    return typed.agg(
        F.min("order_date").alias("earliest_date"), F.max("order_date").alias("latest_date"),
        F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity"),
        F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price"),
        F.count_if(F.col("unit_price").isNull()).alias("missing_unit_price"),
        F.count_if(F.col("unit_price") <= 0).alias("non_positive_unit_price"),
        F.count_if(F.col("order_date").isNull()).alias("missing_date"),
        F.count_if(F.col("region").isNull() | is_blank("region")).alias("blank_region"))


def before_after(typed: DataFrame, full: DataFrame) -> DataFrame:
    def prof(df, stage, region_missing):
        return df.agg(
            F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"),
            F.count_if(region_missing).alias("null_region"),
            F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
            F.count_if(F.col("unit_price").isNull()).alias("null_unit_price"),
            F.max("quantity").cast("double").alias("max_quantity"),
            F.min("unit_price").cast("double").alias("min_unit_price"))
    return prof(typed, "raw", F.col("region").isNull()).unionByName(
        prof(full, "cleaned", F.col("region") == UNKNOWN))


def category_medians(typed: DataFrame, approx_rank_error: float | None = None) -> DataFrame:
    prices = typed.filter(F.col("category").isNotNull()).withColumn(
        "unit_price", null_non_positive("unit_price"))
    if approx_rank_error is None:
        medians = quantiles_by(prices, ["category"], {"median_unit_price": ("unit_price", 0.5)})
        groups = prices.select("category").distinct()
        return groups.join(medians, "category", "left")
    return prices.groupBy("category").agg(
        F.count("unit_price").alias("count"),
        approx_quantile("unit_price", 0.5, approx_rank_error).alias("median_unit_price"))


# ---------------------------------------------------------------- jobs over a table folder

def sales_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required order columns missing from the export (none on a good export)."""
    missing = missing_columns(_orders(spark, tables_dir), REQUIRED_COLUMNS)
    return spark.createDataFrame([(m,) for m in missing], "missing_column string")


def sales_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order export with dates and numbers parsed; unparseable text becomes null."""
    return parse_orders(_orders(spark, tables_dir))


def sales_clean_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The light cleaning used by the sales report."""
    return clean_light(_orders(spark, tables_dir))


def sales_clean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict cleaning used by the health analysis."""
    return clean_strict(_orders(spark, tables_dir))


def sales_clean_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cleaning as a table (no files written)."""
    return clean_full(_orders(spark, tables_dir))


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw export: position, type, non-null count, and the row count."""
    return _profile_schema(_orders(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of parsed quantity, price and
    discount.
    """
    return _profile_numeric(sales_typed(spark, tables_dir), NUMERIC_COLUMNS)


def approx_profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the numeric profile, with quartiles from a sketch (rank error 0.001)."""
    return _profile_numeric(sales_typed(spark, tables_dir), NUMERIC_COLUMNS, approx_rank_error=0.001)


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column after parsing."""
    return _profile_nulls(sales_typed(spark, tables_dir), REQUIRED_COLUMNS)


def profile_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and value extremes and counts of missing, non-positive and blank values after parsing.
    """
    return typed_checks(sales_typed(spark, tables_dir))


def profile_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, nulls, largest quantity and lowest price: parsed export against full cleaning."""
    orders = _orders(spark, tables_dir)
    return before_after(parse_orders(orders), clean_full(orders))


def region_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw region text, null included."""
    return value_counts(_orders(spark, tables_dir).select("region"), "region", "rows")


def category_price_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of the positive parsed prices per category."""
    return category_medians(sales_typed(spark, tables_dir))


def approx_category_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median positive price per category from a sketch (rank error 0.01), with the exact count."""
    return category_medians(sales_typed(spark, tables_dir), approx_rank_error=0.01)


def sales_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and Tukey fences of quantity and price in the full cleaning, with counts outside.
    """
    return iqr_fence_report(full_statistics(_orders(spark, tables_dir)))


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey fences from sketch quartiles (rank error 0.001), with counts outside them."""
    return iqr_fence_report(full_statistics(_orders(spark, tables_dir), approx_rank_error=0.001), with_remaining=False)


def winsorize_changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose quantity or price the full cleaning capped, before and after."""
    return changed_by_capping(_orders(spark, tables_dir))


def region_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity, mean price and discount, and sales per region and category (full
    cleaning).
    """
    return summarize_region_category(sales_clean_full(spark, tables_dir))


def sales_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region by category sales with totals, every pair present, in long form (full cleaning)."""
    return pivot_sales(sales_clean_full(spark, tables_dir))


def sales_by_region_and_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each region and category sold together, with totals (full cleaning)."""
    return sales_by_pair(sales_clean_full(spark, tables_dir))


def category_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and sales per category group via the code table (full cleaning)."""
    return summarize_category_groups(sales_clean_full(spark, tables_dir),
                                     read_table(spark, tables_dir, "category_codes"))


def category_lookup_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows that find their category in the code table, and those that do not.

    No cleaning changes the category, so only that column is read.
    """
    return lookup_match_counts(_orders(spark, tables_dir),
                               read_table(spark, tables_dir, "category_codes"))


def monthly_totals(full: DataFrame) -> DataFrame:
    """Orders, quantity and sales per calendar month of the fully cleaned orders.

    Rows without a parseable date form the (null, null) month, so the
    months add up to the whole table.
    """
    return full.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        (F.coalesce(F.sum(_cents("sales_amount")), F.lit(0)) / F.lit(100.0)).alias("sales"))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and sales per calendar month (full cleaning)."""
    return monthly_totals(sales_clean_full(spark, tables_dir))


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and sales per category (light cleaning)."""
    return summarize_categories(sales_facts(sales_clean_light(spark, tables_dir)))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, truncated total quantity, total and mean sales (light cleaning)."""
    return kpis(sales_facts(sales_clean_light(spark, tables_dir)))


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five regions with the highest sales, ranked (light cleaning)."""
    return best_regions(sales_facts(sales_clean_light(spark, tables_dir)))


# ---------------------------------------------------------------- jobs that write

def clean_sales_full(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full cleaning job: write the cleaned rows (CSV with BOM) and three summaries.

    Fails before writing anything if the category code table repeats a
    category; after writing, re-reads the cleaned CSV and fails if the row
    count changed.  The cleaned table is stored once as
    Parquet and every output reads its columns there.
    """

    codes = read_table(spark, tables_dir, "category_codes")
    require_unique_keys(codes, ["category"], "category_codes")
    cleaned = stored(clean_full(_orders(spark, tables_dir)), "cleaned-orders")
    base = (out_dir or run_dir(spark, "clean_sales_full")).rstrip("/")
    outputs = {
        "sales_cleaned": lambda: cleaned,
        "sales_group_summary": lambda: summarize_region_category(cleaned),
        "sales_pivot": lambda: pivot_sales(cleaned),
        "category_group_summary": lambda: summarize_category_groups(cleaned, codes),
    }
    # The four outputs read the same stored table and are independent jobs.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(lambda item: write_csv_with_bom(item[1](), f"{base}/{item[0]}"),
                      outputs.items()))
    written = cleaned.count()
    read_back = read_back_counts(spark, f"{base}/sales_cleaned", "csv").first()
    if read_back["rows_read"] != written:
        raise RuntimeError(f"cleaned CSV holds {read_back['rows_read']} rows, expected {written}")
    return cleaned


def verify_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fully cleaned rows as CSV, read them back, compare shape."""

    cleaned = stored(clean_full(_orders(spark, tables_dir)), "cleaned-orders")
    path = f"{(out_dir or run_dir(spark, 'round_trip')).rstrip('/')}/sales_cleaned"
    write_csv_with_bom(cleaned, path)
    back = read_csv_text(spark, path, multi_line=True)
    same_columns = back.columns == FULL_COLUMNS
    rows_written = cleaned.agg(F.count(F.lit(1))).scalar()
    rows_read = back.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        rows_written.alias("rows_written"), rows_read.alias("rows_read"),
        F.lit(len(back.columns)).cast("int").alias("columns_read"),
        ((rows_written == rows_read) & F.lit(same_columns)).alias("matches"))


def sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 stamp: str | None = None) -> DataFrame:
    """Light cleaning and the report tables, stored under a run stamp; earlier runs stay."""

    light = stored(sales_facts(clean_light(_orders(spark, tables_dir))), "sales-facts")
    stamp = stamp or run_stamp()
    root = out_dir or run_dir(spark, "sales_report")
    paths = write_snapshot({"report": report_table(light), "kpis": kpis(light),
                            "categories": summarize_categories(light),
                            "top_regions": best_regions(light)}, root, stamp)
    return spark.read.parquet(paths["report"]).filter(F.col("run_ts") == stamp).drop("run_ts")


# ---------------------------------------------------------------- faulty orders

def find_order_issues(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Orders with at least one unusable field, and what is wrong with each such field.

    Only faulty rows are shuffled to drop re-exported copies.
    """
    fields = [c for c in REQUIRED_COLUMNS if c != "order_id"]
    checks = {c: FieldCheck(c).fail_when("missing", F.col(c).isNull() | is_blank(c)) for c in fields}
    checks["order_date"].fail_when("format", parse_iso_date("order_date").isNull())
    checks["category"].fail_when("unknown", F.col("known").isNull())
    for c in NUMERIC_COLUMNS:
        number = parse_decimal(c)
        usable = number.between(0, 1) if c == "discount" else number > 0
        checks[c].fail_when("type", number.isNull()).fail_when("range", ~usable)
    known = codes.select("category").distinct().withColumn("known", F.lit(True))
    return (orders.join(known, "category", "left")
            .select("order_id", collect_errors(list(checks.values())).alias("issues"))
            .where(F.size("issues") > 0).dropDuplicates(["order_id"]))


def order_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every faulty order of the export, to correct the source before reports run."""
    return find_order_issues(_orders(spark, tables_dir), read_table(spark, tables_dir, "category_codes"))
