"""Product collection outcomes from the request-attempt log.

Collection retried each product up to three times; the log keeps one row
per attempt.  Outcomes per product are one grouped aggregate with
bounded buffers (at most three attempt numbers per product), so a product
with many logged rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators.quantiles import approx_quantile
from bazaarflow.sources import read_table

MAX_ATTEMPTS = 3
LATENCY_RANK_ERROR = 0.001


def outcome_state(fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per product, the mergeable facts its outcome is derived from.

    Every buffer is bounded (at most ``max_attempts`` attempt numbers), so
    a product logged many times costs no more than any other, and the
    same aggregate runs as streaming state.
    """
    counted = F.col("attempt").between(1, max_attempts)
    ok = counted & F.coalesce(F.col("outcome") == "ok", F.lit(False))
    return fetch_log.groupBy("item_id").agg(
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("succeeded"),
        F.min(F.when(ok, F.col("attempt"))).cast("int").alias("success_attempt"),
        F.size(F.collect_set(F.when(counted, F.col("attempt")))).cast("int").alias("attempts"),
        F.max_by(F.col("outcome"), F.when(counted, F.col("attempt"))).alias("last_outcome"))


def outcomes_from_state(per_item: DataFrame) -> DataFrame:
    return per_item.select(
        "item_id", "succeeded", "success_attempt", "attempts",
        F.when(F.col("succeeded"), F.lit("ok")).otherwise(F.col("last_outcome")).alias("final_outcome"))


def outcomes(fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per product: succeeded, first successful attempt, attempts logged, final outcome."""
    return outcomes_from_state(outcome_state(fetch_log, max_attempts))


def summary(per_item: DataFrame) -> DataFrame:
    """Totals plus the ascending id lists of retried and failed products."""
    retried = F.col("succeeded") & (F.col("success_attempt") > 1)
    return per_item.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.count_if(retried).alias("retried"),
        F.array_sort(F.collect_list(F.when(retried, F.col("item_id")))).alias("retried_ids"),
        F.array_sort(F.collect_list(F.when(~F.col("succeeded"), F.col("item_id")))).alias("failed_ids"))


def troubled(per_item: DataFrame) -> DataFrame:
    """One row per product that was fetched only after a retry, or not at all."""
    return (per_item.where(~F.col("succeeded") | (F.col("success_attempt") > 1))
            .select("item_id", F.when(F.col("succeeded"), "retried").otherwise("failed").alias("trouble"), "attempts"))


def latency_by_outcome(fetch_log: DataFrame) -> DataFrame:
    """Attempt latency per outcome (logged copies removed): count, mean, median, p95, max.

    Shows how long successful calls take and how close failures sit to
    the timeout.  Latencies are continuous, so the quantiles come from a
    mergeable sketch: each is a logged latency whose rank lies within
    0.001 * n of the exact rank.
    """
    attempts = fetch_log.dropDuplicates()
    return attempts.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("latency_ms").alias("timed_attempts"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        approx_quantile("latency_ms", 0.5, LATENCY_RANK_ERROR).alias("median_latency_ms"),
        approx_quantile("latency_ms", 0.95, LATENCY_RANK_ERROR).alias("p95_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))


def fetch_latency_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt latency per outcome: count, mean, sketch median and p95, max."""
    return latency_by_outcome(read_table(spark, tables_dir, "fetch_log"))


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: success within three attempts, the attempt that succeeded, attempts logged,
    final outcome.
    """
    return outcomes(read_table(spark, tables_dir, "fetch_log"))


def fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products requested, succeeded, failed and succeeded after a retry, with the id lists."""
    return summary(outcomes(read_table(spark, tables_dir, "fetch_log")))


def fetch_troubled_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that were fetched only after a retry, or not at all."""
    return troubled(outcomes(read_table(spark, tables_dir, "fetch_log")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Per product over a view named fetch_log: attempts 1-3 only, a row logged
# twice counted once.

FETCH_OUTCOMES_SQL = """
WITH per_item AS (
    SELECT item_id,
           COALESCE(bool_or(attempt BETWEEN 1 AND 3 AND outcome = 'ok'), false) AS succeeded,
           CAST(MIN(attempt) FILTER (WHERE attempt BETWEEN 1 AND 3 AND outcome = 'ok') AS INTEGER)
               AS success_attempt,
           CAST(COUNT(DISTINCT attempt) FILTER (WHERE attempt BETWEEN 1 AND 3) AS INTEGER) AS attempts,
           (list(outcome ORDER BY attempt DESC) FILTER (WHERE attempt BETWEEN 1 AND 3))[1]
               AS last_outcome
    FROM fetch_log GROUP BY item_id
)
SELECT item_id, succeeded, success_attempt, attempts,
       CASE WHEN succeeded THEN 'ok' ELSE last_outcome END AS final_outcome
FROM per_item
"""

FETCH_SUMMARY_SQL = f"""
WITH o AS ({FETCH_OUTCOMES_SQL})
SELECT COUNT(*) AS requested,
       COUNT(*) FILTER (WHERE succeeded) AS succeeded,
       COUNT(*) FILTER (WHERE NOT succeeded) AS failed,
       COUNT(*) FILTER (WHERE succeeded AND success_attempt > 1) AS retried,
       COALESCE(list_sort(list(item_id) FILTER (WHERE succeeded AND success_attempt > 1)), [])
           AS retried_ids,
       COALESCE(list_sort(list(item_id) FILTER (WHERE NOT succeeded)), []) AS failed_ids
FROM o
"""

FETCH_TROUBLED_PRODUCTS_SQL = f"""
WITH o AS ({FETCH_OUTCOMES_SQL})
SELECT item_id, CASE WHEN succeeded THEN 'retried' ELSE 'failed' END AS trouble, attempts
FROM o WHERE NOT succeeded OR success_attempt > 1
"""
