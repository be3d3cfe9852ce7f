"""Expected daily sales per category after the last order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.plans.health import PERIOD_DAYS
from bazaarflow.plans.sales import sales_clean_full
from bazaarflow.session import stored

USUAL = (0.5, 2.0)  # days outside these multiples of the median day don't shape the trend


def forecast(daily: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Trend times weekday for the `days` after the last order date of all categories.

    `daily` has order_date, category and sales, one row a day; a day without
    orders counts as no sales from a category's first day on.  The trend is a
    line through usual days.  A weekday's factor is the median ratio to it, and
    the 10th and 90th percentile of all ratios to both bound the expected range.
    """
    daily = daily.where("order_date IS NOT NULL AND category IS NOT NULL")
    last = daily.agg(F.max("order_date")).scalar()
    every = (daily.groupBy("category").agg(F.min("order_date").alias("first"))
             .select("category", F.explode(F.sequence("first", last)).alias("order_date")))
    day, weekday = F.unix_date("order_date"), F.weekday("order_date")
    series = stored(every.join(daily, ["category", "order_date"], "left").select(
        "category", "order_date", day.alias("day"), weekday.alias("weekday"),
        F.coalesce("sales", F.lit(0.0)).alias("sales")), "series")

    middle = series.groupBy("category").agg(F.median("sales").alias("middle"))
    usual = F.col("sales").between(F.col("middle") * USUAL[0], F.col("middle") * USUAL[1])
    line = (series.join(middle, "category").where(usual).groupBy("category")
            .agg(F.coalesce(F.regr_slope("sales", "day"), F.lit(0.0)).alias("slope"),
                 F.avg("day").alias("mean_day"), F.avg("sales").alias("mean_sales")))
    trend = F.greatest(F.col("mean_sales") + F.col("slope") * (F.col("day") - F.col("mean_day")), F.lit(0.0))
    ratios = series.join(line, "category").withColumn("ratio", F.try_divide("sales", trend))
    factors = stored(ratios.groupBy("category", "weekday").agg(F.median("ratio").alias("factor")), "weekdays")
    spread = (ratios.join(factors, ["category", "weekday"]).groupBy("category")
              .agg(*(F.percentile(F.try_divide("ratio", "factor"), p).alias(name)
                     for name, p in (("low", 0.1), ("high", 0.9)))))

    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days)))
    expected = F.coalesce(trend * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return (line.withColumn("order_date", ahead).withColumns({"day": day, "weekday": weekday})
            .join(factors, ["category", "weekday"], "left").join(spread, "category", "left")
            .select("order_date", "category", expected.alias("expected_sales"),
                    (expected * F.coalesce("low", F.lit(1.0))).alias("low_sales"),
                    (expected * F.coalesce("high", F.lit(1.0))).alias("high_sales")))


def category_days(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date", "category").agg(F.sum("sales_amount").alias("sales"))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily sales per category for the 30 days after the last order date.

    Learned from the fully cleaned orders, as a few uncapped outliers would
    outweigh all other sales of a day.
    """
    return forecast(stored(category_days(sales_clean_full(spark, tables_dir)), "category-days"))
