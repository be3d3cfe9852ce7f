"""Access-log report.

Every count of the report (total, 5xx, per status, path, hour and client
address) comes from one scan: each line is expanded into its
``(dimension, key)`` pairs and a single grouped count folds them, with
partial aggregation before the shuffle.  The same expansion drives the
streaming version, so batch and stream agree by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.functions import hour_of_timestamp_text, safe_share_pct
from bazaarflow.functions.text import WHITE_SPACE
from bazaarflow.operators.relational import top_k
from bazaarflow.session import ensure_checkpoint_dir
from bazaarflow.sources import read_table

TOP_IPS = 10
VISIT_PAUSE = "INTERVAL 30 MINUTES"  # a longer pause ends a visit
LINES_PER_TASK = 500_000
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_server_error(status: Column) -> Column:
    """Status text starting with '5', as given (no trimming)."""
    return F.coalesce(status.startswith("5"), F.lit(False))


def dimension_pairs(log: DataFrame, with_ip: bool = True) -> DataFrame:
    """One ``(dimension, key)`` row per counted fact of each line."""
    def pair(dim, key):
        return F.struct(F.lit(dim).alias("dimension"), key.cast("string").alias("key"))

    parts = [
        pair("total", F.lit(None)),
        F.when(is_server_error(F.col("status")), pair("error_5xx", F.lit(None))),
        pair("status", F.col("status")),
        pair("path", F.col("path")),
        pair("hour", hour_of_timestamp_text("timestamp")),
    ]
    if with_ip:
        parts.append(pair("ip", F.col("ip")))
    return log.select(F.inline(F.array_compact(F.array(*parts))))


def dimension_counts(log: DataFrame, with_ip: bool = True) -> DataFrame:
    return dimension_pairs(log, with_ip).groupBy("dimension", "key").agg(
        F.count(F.lit(1)).alias("requests"))


def with_headline_rows(counts: DataFrame) -> DataFrame:
    """Ensure the 'total' and 'error_5xx' rows exist, with 0 when nothing was counted."""
    fixed = counts.sparkSession.createDataFrame([("total",), ("error_5xx",)], "dimension string")
    present = counts.filter(F.col("dimension").isin("total", "error_5xx")).select("dimension")
    missing = fixed.join(present, "dimension", "left_anti").select(
        "dimension", F.lit(None).cast("string").alias("key"), F.lit(0).cast("long").alias("requests"))
    return counts.unionByName(missing)


def busiest_ips(log: DataFrame, n: int = TOP_IPS) -> DataFrame:
    per_ip = log.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(per_ip, [F.desc("requests"), F.asc("ip")], n).select("rank", "ip", "requests")


def report(log: DataFrame, n: int = TOP_IPS) -> DataFrame:
    """The full report as one long table: dimension, key, requests, share_pct, rank.

    The per-(dimension, key) counts are checkpointed once to the shared
    folder: the plain rows, the top-address ranking and the total all read
    that small table, so the log itself is scanned exactly once (filters on
    the dimension would otherwise be pushed below the aggregate and split
    it into separate scans).
    """
    ensure_checkpoint_dir(log.sparkSession)
    counts = with_headline_rows(dimension_counts(log, with_ip=True).checkpoint(eager=True))
    total = counts.filter(F.col("dimension") == "total").select("requests").scalar()
    plain = counts.filter(F.col("dimension") != "ip").withColumn("rank", F.lit(None).cast("int"))
    top = top_k(counts.filter(F.col("dimension") == "ip"),
                [F.desc("requests"), F.asc("key")], n).withColumn("dimension", F.lit("top_ip"))
    both = plain.unionByName(top.select("dimension", "key", "requests", "rank"))
    return both.select("dimension", "key", "requests",
                       safe_share_pct(F.col("requests"), total).alias("share_pct"), "rank")


def error_rate(log: DataFrame) -> DataFrame:
    agg = log.agg(F.count(F.lit(1)).alias("total_requests"),
                  F.count_if(is_server_error(F.col("status"))).alias("error_requests"))
    return agg.withColumn("error_rate_pct", safe_share_pct("error_requests", "total_requests"))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole access-log report: total, 5xx count, counts by status, path and hour, top ten
    addresses, shares.
    """
    return report(_log(spark, tables_dir))


def log_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total lines, lines whose status text starts with '5', and their percentage (0 for an empty
    log).
    """
    return error_rate(_log(spark, tables_dir))


def _count_by(log: DataFrame, key: Column, name: str) -> DataFrame:
    return log.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("requests"))


def log_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per status text as given."""
    return _count_by(_log(spark, tables_dir), F.col("status"), "status")


def log_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per requested path, query string included."""
    return _count_by(_log(spark, tables_dir), F.col("path"), "path")


def log_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour of day (characters 12-13 of the timestamp text), all dates merged."""
    return _count_by(_log(spark, tables_dir), hour_of_timestamp_text("timestamp"), "hour")


def log_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per client address text."""
    return _count_by(_log(spark, tables_dir), F.col("ip"), "ip")


def top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest client addresses, ties to the smaller address, ranked from 1."""
    return busiest_ips(_log(spark, tables_dir))


def errors_by_hour(log: DataFrame) -> DataFrame:
    """Per hour of day: requests, 5xx requests and their share, to spot failing hours."""
    per_hour = log.groupBy(hour_of_timestamp_text("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_server_error(F.col("status"))).alias("error_requests"))
    return per_hour.withColumn("error_rate_pct", safe_share_pct("error_requests", "requests"))


def log_errors_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: lines, 5xx lines and the 5xx share."""
    return errors_by_hour(_log(spark, tables_dir))


def search_text(path: Column) -> Column:
    """The decoded first `q` parameter of a path's query string, null if it has none.

    A percent sign without two hex digits stays as written.
    """
    query = F.when(F.instr(path, "?") > 0, F.substr(path, F.instr(path, "?") + 1))
    value = F.substr(F.get(F.filter(F.split(query, "&"),
                                    lambda p: F.substring_index(p, "=", 1) == "q"), F.lit(0)), F.lit(3))
    return F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def count_search_terms(log: DataFrame) -> DataFrame:
    """Searches holding each term, and the clients that made them.

    Counted per term and client first, so that a very common term spreads over tasks.
    """
    terms = F.array_distinct(F.split(F.lower(search_text(F.col("path"))), f"[{WHITE_SPACE}]+"))
    return (log.select("ip", F.explode(terms).alias("term")).where("term != ''")
            .groupBy("term", "ip").agg(F.count(F.lit(1)).alias("searches"))
            .groupBy("term").agg(F.sum("searches").alias("searches"), F.count("ip").alias("clients")))


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors search for: searches and clients per term."""
    return count_search_terms(read_table(spark, tables_dir, "access_log"))


def line_time() -> Column:
    """When a line was written; null unless its text is a real time."""
    return F.when(F.col("timestamp").rlike(_TIMESTAMP), F.col("timestamp").try_cast("timestamp_ntz"))


def tasks_for(log: DataFrame) -> int:
    """How many tasks to deal lines out to, so that none holds more when the log grows."""
    return 4 + log.count() // LINES_PER_TASK


def _join_visits(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join parts of visits that follow one another without a long pause."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    paused = F.col("started_at") > F.lag("ended_at").over(order) + F.expr(VISIT_PAUSE)
    return (parts.withColumn("paused", F.coalesce(paused, F.lit(False)).cast("int"))
            .withColumn("visit", F.sum("paused").over(order)).groupBy(*keys, "visit")
            .agg(F.min_by("entry_path", "started_at").alias("entry_path"),
                 F.max_by("exit_path", "ended_at").alias("exit_path"),
                 F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("requests").alias("requests"), F.sum("error_requests").alias("error_requests")))


def visits(log: DataFrame) -> DataFrame:
    """Visits of each client (address and agent); lines without a real time are left out.

    Lines are counted per second, joined within days, and the day's visits
    then across days, so that a crawler's lines spread over tasks.
    """
    client, tasks = ["ip", "user_agent"], tasks_for(log)
    seconds = (log.withColumn("started_at", line_time()).where("started_at IS NOT NULL")
               .withColumn("day", F.to_date("started_at")).repartition(tasks, *client, "day")
               .groupBy(*client, "day", "started_at")
               .agg(F.min("path").alias("entry_path"), F.count(F.lit(1)).alias("requests"),
                    F.count_if(is_server_error(F.col("status"))).alias("error_requests"))
               .withColumns({"ended_at": F.col("started_at"), "exit_path": F.col("entry_path")}))
    days = _join_visits(seconds, [*client, "day"]).repartition(tasks, *client)
    return _join_visits(days, client).select(
        *client, "started_at", "ended_at", "requests", "error_requests", "entry_path", "exit_path")


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the site is used: visits with length, errors, entry and exit page."""
    return visits(read_table(spark, tables_dir, "access_log"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL over a view named access_log, used by the test-suite as an
# independent statement of what each report returns.

LOG_ERROR_RATE_SQL = """
SELECT COUNT(*) AS total_requests,
       COUNT(*) FILTER (WHERE starts_with(status, '5')) AS error_requests,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE COUNT(*) FILTER (WHERE starts_with(status, '5')) * 100.0 / COUNT(*) END AS error_rate_pct
FROM access_log
"""

REQUESTS_BY_STATUS_SQL = "SELECT status, COUNT(*) AS requests FROM access_log GROUP BY status"
REQUESTS_BY_PATH_SQL = "SELECT path, COUNT(*) AS requests FROM access_log GROUP BY path"
REQUESTS_BY_HOUR_SQL = ("SELECT substring(timestamp, 12, 2) AS hour, COUNT(*) AS requests "
                        "FROM access_log GROUP BY 1")
REQUESTS_BY_IP_SQL = "SELECT ip, COUNT(*) AS requests FROM access_log GROUP BY ip"

TOP_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests
FROM (SELECT ip, COUNT(*) AS requests FROM access_log GROUP BY ip)
ORDER BY requests DESC, ip LIMIT 10
"""

LOG_REPORT_SQL = """
WITH pairs AS (
    SELECT 'status' AS dimension, status AS key FROM access_log
    UNION ALL SELECT 'path', path FROM access_log
    UNION ALL SELECT 'hour', substring(timestamp, 12, 2) FROM access_log
), counts AS (
    SELECT dimension, key, COUNT(*) AS requests, CAST(NULL AS INTEGER) AS rank
    FROM pairs GROUP BY dimension, key
    UNION ALL SELECT 'total', NULL, COUNT(*), NULL FROM access_log
    UNION ALL SELECT 'error_5xx', NULL, COUNT(*) FILTER (WHERE starts_with(status, '5')), NULL
    FROM access_log
), top AS (
    SELECT 'top_ip' AS dimension, ip AS key, requests,
           CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank
    FROM (SELECT ip, COUNT(*) AS requests FROM access_log GROUP BY ip)
    ORDER BY requests DESC, ip LIMIT 10
), total AS (SELECT COUNT(*) AS n FROM access_log)
SELECT dimension, key, requests,
       CASE WHEN n = 0 THEN 0.0 ELSE requests * 100.0 / n END AS share_pct, rank
FROM (SELECT * FROM counts UNION ALL SELECT * FROM top), total
"""

LOG_COUNTS_SQL = """
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS key, COUNT(*) AS requests FROM access_log
UNION ALL SELECT 'error_5xx', NULL, COUNT(*) FILTER (WHERE starts_with(status, '5')) FROM access_log
UNION ALL SELECT 'status', status, COUNT(*) FROM access_log GROUP BY status
UNION ALL SELECT 'path', path, COUNT(*) FROM access_log GROUP BY path
UNION ALL SELECT 'hour', substring(timestamp, 12, 2), COUNT(*) FROM access_log GROUP BY 2
UNION ALL SELECT 'ip', ip, COUNT(*) FROM access_log GROUP BY ip
"""

LOG_ERRORS_BY_HOUR_SQL = """
SELECT substring(timestamp, 12, 2) AS hour, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE starts_with(status, '5')) AS error_requests,
       COUNT(*) FILTER (WHERE starts_with(status, '5')) * 100.0 / COUNT(*) AS error_rate_pct
FROM access_log GROUP BY 1
"""

SITE_VISITS_SQL = """
WITH lines AS (
    SELECT ip, user_agent, path, status, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS seen_at
    FROM access_log
    WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
), marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY ip, user_agent ORDER BY seen_at) + INTERVAL 30 MINUTE AS paused
    FROM lines WHERE seen_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE paused)
                  OVER (PARTITION BY ip, user_agent ORDER BY seen_at) AS visit
    FROM marked
), bounded AS (
    SELECT *, min(seen_at) OVER (PARTITION BY ip, user_agent, visit) AS started_at,
           max(seen_at) OVER (PARTITION BY ip, user_agent, visit) AS ended_at
    FROM numbered
)
SELECT ip, user_agent, started_at, ended_at, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE starts_with(status, '5')) AS error_requests,
       MIN(path) FILTER (WHERE seen_at = started_at) AS entry_path,
       MIN(path) FILTER (WHERE seen_at = ended_at) AS exit_path
FROM bounded GROUP BY ip, user_agent, started_at, ended_at
"""
