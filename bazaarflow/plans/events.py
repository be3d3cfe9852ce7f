"""Behaviour-event summary, computed through the DataFrame API and through
SQL, with a cross-check that reports any disagreement per event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.functions import round_half_even
from bazaarflow.operators.relational import compare_tables
from bazaarflow.sources import read_table

# Per event type (as given, null included): events, total and mean amount.
# Plain SQL that Spark and DuckDB both accept; {events} names the input.
EVENT_SUMMARY_SQL = """
SELECT event_type,
       COUNT(event_id) AS event_count,
       SUM(amount)     AS total_amount,
       AVG(amount)     AS avg_amount
FROM {events}
GROUP BY event_type
"""


def summarize_events(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(
        F.count("event_id").alias("event_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"))


def summarize_events_sql(spark: SparkSession, events: DataFrame) -> DataFrame:
    """The same summary through Spark SQL over ``events`` bound as a view."""
    return spark.sql(EVENT_SUMMARY_SQL, events=events)


def crosscheck(left: DataFrame, right: DataFrame, rel_tol: float = 1e-5,
               abs_tol: float = 1e-8) -> DataFrame:
    """Align two summaries on event type (null matches null) and flag disagreements.

    Means are rounded half-even to 6 decimals on both sides first.
    """
    def side(df):
        return df.select("event_type", F.col("event_count").alias("count"),
                         round_half_even("avg_amount", 6).alias("avg"))

    cmp = compare_tables(side(left), side(right), ["event_type"], ["count"], ["avg"],
                         rel_tol, abs_tol)
    return cmp.select("event_type", "count_a", "count_b", "avg_a", "avg_b", "matches")


def event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type as given (null type included): events with an id, total and mean amount."""
    return summarize_events(read_table(spark, tables_dir, "shop_events"))


def event_summary_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event summary through the DataFrame API and through SQL, aligned per type with an
    agreement flag.
    """
    events = read_table(spark, tables_dir, "shop_events")
    return crosscheck(summarize_events(events), summarize_events_sql(spark, events))
