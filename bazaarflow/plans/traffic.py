"""Outages of the site and its visitors per period, from the access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators.running import running_totals
from bazaarflow.plans.logs import SITE_VISITS_SQL, is_server_error, line_time, visits
from bazaarflow.session import run_dir, stored
from bazaarflow.sources import read_table

OUTAGE_SECONDS = 3  # failed seconds in a row that make an outage
SKETCH_SIZE = 14  # 2 ** 14 registers: off by 0.8% in the mean
PERIODS = ("hour", "day", "week", "month")


def clock_seconds(at: str) -> Column:
    """Seconds from 1970 to a time without zone."""
    return F.unix_date(F.to_date(at)) * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def find_outages(log: DataFrame) -> DataFrame:
    """Runs of seconds in which every line of a page failed, and the visits they met.

    Seconds between two successes of a page share the number of successes before
    them.  Open visits are those begun by the end of an outage less those over
    before it, read off running totals, so no outage is compared with all visits.
    """
    client = ["ip", "user_agent"]
    lines = (log.select(*client, F.substring_index("path", "?", 1).alias("page"), "status", line_time().alias("at"))
             .where("at IS NOT NULL"))
    seconds = stored(lines.groupBy("page", "at").agg(F.count("*").alias("requests"),
                                                     F.bool_and(is_server_error(F.col("status"))).alias("failed"))
                     .withColumn("successes", (~F.col("failed")).cast("int")), "page-seconds")
    failed = stored(running_totals(seconds, "page", clock_seconds("at"), ["at"], ["successes"]).where("failed"), "failed-seconds")
    outages = stored(failed.groupBy("page", "successes").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("requests").alias("failed_requests"),
        F.count("*").alias("seconds")).where(F.col("seconds") >= OUTAGE_SECONDS), "outages")

    seen = stored(visits(log).select(*client, F.col("started_at").alias("entered_at"), F.col("ended_at").alias("left_at")), "visits")
    just_before = F.col("started_at") - F.expr("INTERVAL 1 SECOND")
    moment = lambda rows, at, entered, left: rows.select(
        F.lit("site").alias("site"), at.alias("at"), F.lit(entered).alias("entered"), F.lit(left).alias("gone"))
    moments = (moment(seen, F.col("entered_at"), 1, 0).union(moment(seen, F.col("left_at"), 0, 1))
               .union(moment(outages, F.col("ended_at"), 0, 0)).union(moment(outages, just_before, 0, 0))
               .groupBy("site", "at").agg(F.sum("entered").alias("entered"), F.sum("gone").alias("gone")))
    so_far = stored(running_totals(moments, "site", clock_seconds("at"), ["at"], ["entered", "gone"]), "visits-so-far")

    # Few lines belong to an outage, and a client makes few visits a day.
    struck = stored(failed.select("page", "at", "successes").join(outages.select("page", "successes", "ended_at"), ["page", "successes"]),
                    "struck-seconds")
    met = stored(lines.select(*client, "page", "at").join(struck, ["page", "at"]).distinct().withColumn("day", F.to_date("at")),
                 "struck-lines")
    days = seen.withColumn("day", F.explode(F.sequence(F.to_date("entered_at"), F.to_date("left_at"))))
    hit = (met.join(days, [*client, "day"]).where("at BETWEEN entered_at AND left_at")
           .select("page", "successes", "ended_at", *client, "entered_at", "left_at").distinct()
           .groupBy("page", "successes").agg(F.count("*").alias("visits_hit"),
                                             F.count_if(F.col("left_at") <= F.col("ended_at")).alias("visits_lost")))
    return (outages.withColumn("just_before", just_before)
            .join(so_far.select(F.col("at").alias("ended_at"), "entered"), "ended_at")
            .join(so_far.select(F.col("at").alias("just_before"), "gone"), "just_before")
            .join(hit, ["page", "successes"])
            .select("page", "started_at", "ended_at", "failed_requests", (F.col("entered") - F.col("gone")).alias("visits_open"),
                    "visits_hit", "visits_lost"))


def hourly_visitors(log: DataFrame) -> DataFrame:
    """Lines of each hour and a sketch of its clients; sketches of any hours can be merged."""
    return (log.select(F.date_trunc("hour", line_time()).cast("timestamp_ntz").alias("hour"),
                       F.xxhash64("ip", "user_agent").alias("client")).where("hour IS NOT NULL")
            .groupBy("hour").agg(F.count("*").alias("requests"), F.hll_sketch_agg("client", SKETCH_SIZE).alias("visitors")))


def visitors_per_period(hours: DataFrame) -> DataFrame:
    """Requests and distinct visitors per hour, day, week, month and over all."""
    period = lambda unit, start: F.struct(F.lit(unit).alias("unit"), start.cast("timestamp_ntz").alias("period_start"))
    periods = [period(unit, F.date_trunc(unit, "hour")) for unit in PERIODS] + [period("all", F.lit(None))]
    return (hours.select(F.inline(F.array(*periods)), "requests", "visitors").groupBy("unit", "period_start")
            .agg(F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors")))


def outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a page was failing, and how many visits were open, hit or lost at that time."""
    return find_outages(read_table(spark, tables_dir, "access_log"))


def visitors_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct visitors per period, from hourly summaries that are stored to answer any other."""
    path = f"{out_dir or run_dir(spark, 'visitors')}/hours"
    hourly_visitors(read_table(spark, tables_dir, "access_log")).write.parquet(path)
    return visitors_per_period(spark.read.parquet(path))


# Reference SQL (DuckDB) over a view named access_log.

OUTAGE_IMPACT_SQL = f"""
WITH visits AS ({SITE_VISITS_SQL}), lines AS (
    SELECT ip, user_agent, string_split(path, '?')[1] AS page, status, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS seen_at
    FROM access_log
    WHERE regexp_full_match(timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), seconds AS (
    SELECT page, seen_at, COUNT(*) AS requests, bool_and(starts_with(status, '5')) AS failed
    FROM lines WHERE seen_at IS NOT NULL GROUP BY page, seen_at
), numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY page ORDER BY seen_at) AS successes FROM seconds
), outages AS (
    SELECT page, MIN(seen_at) AS started_at, MAX(seen_at) AS ended_at, CAST(SUM(requests) AS BIGINT) AS failed_requests
    FROM numbered WHERE failed GROUP BY page, successes HAVING COUNT(*) >= 3
)
SELECT o.page, o.started_at, o.ended_at, o.failed_requests, COUNT(*) AS visits_open,
       COUNT(*) FILTER (WHERE hit) AS visits_hit, COUNT(*) FILTER (WHERE hit AND left_at <= o.ended_at) AS visits_lost
FROM (
    SELECT o.*, v.ended_at AS left_at, EXISTS (
        SELECT 1 FROM lines l WHERE l.page = o.page AND l.ip = v.ip AND l.user_agent = v.user_agent
        AND l.seen_at BETWEEN o.started_at AND o.ended_at AND l.seen_at BETWEEN v.started_at AND v.ended_at) AS hit
    FROM outages o JOIN visits v ON v.started_at <= o.ended_at AND v.ended_at >= o.started_at
) o GROUP BY ALL
"""
