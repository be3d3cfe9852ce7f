"""Shop users: how far they get towards a purchase, and what buyers are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.functions import normalize_lower, round_half_even
from bazaarflow.operators.quantiles import quantile_by_ranges
from bazaarflow.session import stored
from bazaarflow.sources import read_table

FUNNEL = ["view", "click", "add_to_cart", "purchase"]


def funnel(events: DataFrame) -> DataFrame:
    """Users per funnel step, share of the step before, and median seconds between both.

    A step is reached by its first event at or after the step before.  Repeated
    deliveries change no minimum, so they need not be removed.
    """
    typed = events.where("user_id IS NOT NULL").select(
        "user_id", "ts", normalize_lower("event_type").alias("event_type"))
    users = typed.where(F.col("event_type") == FUNNEL[0]).groupBy("user_id").agg(F.min("ts").alias("t1"))
    for step, name in enumerate(FUNNEL[1:], start=2):
        later = typed.where(F.col("event_type") == name).select(F.col("user_id").alias("user"), "ts")
        users = (users.join(later, (F.col("user_id") == F.col("user")) & (F.col("ts") >= F.col(f"t{step - 1}")), "left")
                 .groupBy("user_id").agg(*[F.min(f"t{k}").alias(f"t{k}") for k in range(1, step)],
                                         F.min("ts").alias(f"t{step}")))

    def reached(step: int):
        seconds = (F.expr(f"CAST(CAST(t{step} - t{step - 1} AS INTERVAL SECOND) AS DECIMAL(18, 6))")
                   if step > 1 else F.lit(None))
        return F.when(F.col(f"t{step}").isNotNull(), F.struct(
            F.lit(step).alias("step"), seconds.cast("double").alias("seconds")))

    counted = (users.select(F.inline(F.array_compact(F.array(*map(reached, range(1, 5))))))
               .groupBy("step", "seconds").agg(F.count(F.lit(1)).alias("n")))
    counted = stored(counted, "step-times")
    medians = quantile_by_ranges(counted.where("seconds IS NOT NULL"), "step", "seconds", "n", 0.5)
    counted = (counted.groupBy("step").agg(F.sum("n").alias("users"))
               .join(medians.withColumnRenamed("quantile", "median_seconds"), "step", "left"))
    steps = events.sparkSession.range(1, 5).select(
        F.col("id").cast("int").alias("step"),
        F.element_at(F.array(*map(F.lit, FUNNEL)), F.col("id").cast("int")).alias("event_type"))
    before = F.lag("users").over(Window.orderBy("step"))  # four rows
    return (steps.join(counted, "step", "left").withColumn("users", F.coalesce("users", F.lit(0)))
            .select("step", "event_type", "users",
                    F.when(before > 0, F.col("users") / before * 100).alias("share_of_previous_pct"),
                    "median_seconds"))


def buyer_values(events: DataFrame) -> DataFrame:
    """Purchases, refunds, net spending and standing of every user with a purchase.

    Standing needs the number of buyers below each amount.  Amounts are counted
    and dealt in ranges; running sums within a range are added to the totals of
    the ranges before it, so no task sorts all buyers.
    """
    kind = normalize_lower("event_type")
    paid = (events.select("event_id", "user_id", "ts", kind.alias("kind"),
                          F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0)).alias("amount"))
            .where(F.col("kind").isin("purchase", "refund")).dropDuplicates(["event_id"]))
    bought = F.col("kind") == "purchase"
    net = F.sum(F.when(bought, F.col("amount")).otherwise(-F.col("amount")))
    buyers = stored(paid.groupBy("user_id").agg(
        F.count_if(bought).alias("purchases"), F.count_if(~bought).alias("refunds"),
        round_half_even(net, 2).alias("net_amount"),
        F.min(F.when(bought, F.col("ts"))).alias("first_purchase_at"),
        F.max(F.when(bought, F.col("ts"))).alias("last_purchase_at")).where("purchases > 0"), "buyers")

    amounts = stored(buyers.groupBy("net_amount").agg(F.count(F.lit(1)).alias("n"))
                     .repartitionByRange("net_amount")
                     .withColumn("part", F.spark_partition_id()), "buyer-amounts")
    ranges = amounts.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("net_amount")) - F.col("n")
    below = (amounts.withColumn("inside", inside).join(ranges, "part")
             .select("net_amount", (F.col("inside") + F.col("before")).alias("below")))
    others = buyers.agg(F.count(F.lit(1)) - 1).scalar()
    return buyers.join(below, "net_amount").select(
        "user_id", "purchases", "refunds", "net_amount", "first_purchase_at", "last_purchase_at",
        F.when(others > 0, F.col("below") / others * 100).otherwise(0.0).alias("buyers_below_pct"))


def retention(events: DataFrame) -> DataFrame:
    """Per week of first activity, the users still active in each later week.

    Events are first reduced to one row per user and week.
    """
    week = F.trunc(F.to_date("ts"), "week")
    active = events.select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(F.count("*").alias("active_users"))
    everyone = F.max("active_users").over(Window.partitionBy("cohort_week"))  # all are active in their first week
    return counts.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
                         everyone.alias("cohort_users"), "active_users",
                         (F.col("active_users") / everyone * 100).alias("retained_pct"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users get from viewing to a purchase, and how long each step takes."""
    return funnel(read_table(spark, tables_dir, "shop_events"))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each buyer is worth to the shop, and the standing among all buyers."""
    return buyer_values(read_table(spark, tables_dir, "shop_events"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users come back in the weeks after their first."""
    return retention(read_table(spark, tables_dir, "shop_events"))


# Reference SQL (DuckDB) over a view named shop_events.

USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM shop_events),
cohorts AS (SELECT user_id, MIN(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_users,
       COUNT(*) AS active_users, COUNT(*) * 100.0 / cohort_users AS retained_pct
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""
