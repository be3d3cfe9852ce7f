"""Reports that stay current while rows arrive, from running sums that any batch can add to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions import normalize_lower, parse_decimal, round_half_even
from bazaarflow.operators.clean import null_non_positive
from bazaarflow.plans.sales import region_or_unknown
from bazaarflow.plans.sales_sql import LIGHT_CTE


def price_sums(orders: DataFrame) -> DataFrame:
    """Sums per region, category and price, each order counted once.

    An order without a price is worth its category's median, which later orders
    may still move.  Its quantity after discount is therefore summed apart, and
    the counts per price give the medians.
    """
    quantity = parse_decimal("quantity")
    discount = F.coalesce(parse_decimal("discount"), F.lit(0.0))
    return (orders.dropDuplicates(["order_id"])
            .groupBy(region_or_unknown(False).alias("region"), "category",
                     null_non_positive(parse_decimal("unit_price")).alias("unit_price"))
            .agg(F.count("*").alias("orders"), F.sum(quantity).alias("quantity"),
                 F.sum(quantity * (1 - discount)).alias("full_priced")))


def report_from_price_sums(sums: DataFrame) -> DataFrame:
    """Orders, quantity and sales in total, per category and per region."""
    known = sums.where("category IS NOT NULL AND unit_price IS NOT NULL")
    medians = known.groupBy("category").agg(F.percentile("unit_price", F.lit(0.5), F.col("orders")).alias("median"))
    valued = (sums.join(medians, "category", "left")
              .withColumn("sales", F.coalesce("unit_price", "median") * F.col("full_priced")))
    totals = [F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
              F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
              round_half_even(F.coalesce(F.sum("sales"), F.lit(0.0)), 2).alias("sales")]
    keys = F.inline(F.array(*(F.struct(F.lit(k).alias("section"), F.col(k).alias("key")) for k in ("category", "region"))))
    parts = valued.select(keys, "orders", "quantity", "sales").where("key IS NOT NULL").groupBy("section", "key").agg(*totals)
    total = valued.agg(*totals).select(F.lit("total").alias("section"), F.lit(None).cast("string").alias("key"),
                                       "orders", "quantity", "sales")
    return total.unionByName(parts)


def hourly_sums(events: DataFrame) -> DataFrame:
    """Purchases, refunds and net amount per clock hour, each event counted once."""
    kind, amount = normalize_lower("event_type"), F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0))
    bought = F.col("kind") == "purchase"
    return (events.dropDuplicates(["event_id"])
            .select(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"), kind.alias("kind"),
                    amount.alias("amount"))
            .where(F.col("kind").isin("purchase", "refund")).groupBy("hour_start")
            .agg(F.count_if(bought).alias("purchases"), F.count_if(~bought).alias("refunds"),
                 F.sum(F.when(bought, F.col("amount")).otherwise(-F.col("amount"))).alias("net_amount")))


# Reference SQL (DuckDB) over the whole tables.

LIVE_SALES_SQL = f"""
WITH shop_orders AS (SELECT DISTINCT * FROM shop_orders), {LIGHT_CTE}, keyed AS (
    SELECT 'total' AS section, NULL AS key, * FROM light
    UNION ALL SELECT 'category', category, * FROM light WHERE category IS NOT NULL
    UNION ALL SELECT 'region', region, * FROM light
)
SELECT section, key, COUNT(*) AS orders, COALESCE(SUM(quantity), 0.0) AS quantity,
       round_even(COALESCE(SUM(sales_amount), 0.0), 2) AS sales
FROM keyed GROUP BY section, key
"""

HOURLY_SALES_SQL = r"""
WITH once AS (
    SELECT DISTINCT event_id, ts, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS kind,
           CASE WHEN isnan(amount) THEN 0 ELSE COALESCE(amount, 0) END AS amount
    FROM shop_events
)
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour_start,
       COUNT(*) FILTER (WHERE kind = 'purchase') AS purchases, COUNT(*) FILTER (WHERE kind = 'refund') AS refunds,
       round_even(SUM(CASE WHEN kind = 'purchase' THEN amount ELSE -amount END), 2) AS net_amount
FROM once WHERE kind IN ('purchase', 'refund') GROUP BY 1
"""
