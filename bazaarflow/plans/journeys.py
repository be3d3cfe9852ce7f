"""The ways that visitors commonly take through the site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.operators.running import running_totals
from bazaarflow.plans.logs import VISIT_PAUSE, line_time, tasks_for
from bazaarflow.plans.traffic import clock_seconds
from bazaarflow.session import stored
from bazaarflow.sources import read_table

LEAST_SHARE_PCT = 1  # of the visits with two or more pages


def journey_steps(log: DataFrame) -> DataFrame:
    """The pages of each visit in order, numbered along its client; a page directly after itself is left out.

    Lines are compared with their neighbours within days, so that a crawler's
    lines spread over tasks.  A line close to midnight stands in both days, so
    none misses a neighbour of its visit.  Visits of a single line hold no
    sequence and are left out.
    """
    client = F.unhex(F.md5(F.to_json(F.struct("ip", "user_agent"))))
    at, pause = F.col("at"), F.expr(VISIT_PAUSE)
    near = F.array_distinct(F.array(F.to_date(at - pause), F.to_date(at), F.to_date(at + pause)))
    lines = (log.select(client.alias("client"), line_time().alias("at"), F.substring_index("path", "?", 1).alias("page"))
             .where("at IS NOT NULL").withColumn("day", F.explode(near))
             .repartition(tasks_for(log), "client", "day").distinct())
    order = Window.partitionBy("client", "day").orderBy("at", "page")
    before, after = F.lag("at").over(order), F.lead("at").over(order)
    entered = before.isNull() | (at > before + pause)
    left = after.isNull() | (after > at + pause)
    again = F.lag("page").over(order).eqNullSafe(F.col("page"))
    steps = stored(lines.select("client", "day", "at", "page", entered.alias("entered"), left.alias("left"), again.alias("again"))
                   .where((F.col("day") == F.to_date("at")) & F.when(F.col("entered"), ~F.col("left")).otherwise(~F.col("again")))
                   .select("client", "at", "page", F.col("entered").cast("int").alias("visit"), F.lit(1).alias("step")), "steps")
    return (running_totals(steps, "client", clock_seconds("at"), ["at", "page"], ["visit", "step"])
            .select("client", "visit", "step", "page"))


def common_sequences(steps: DataFrame, least_share_pct: float = LEAST_SHARE_PCT) -> DataFrame:
    """Page sequences of any length that enough visits contain without gaps.

    A sequence can only be common if it is so without its first and without its
    last page.  Each turn therefore joins common sequences that start one step
    apart, until none is left; places without a common sequence drop out early.
    """
    place = ["client", "visit", "step"]
    found = stored(steps.select(*place, F.array("page").alias("pages")), "sequences")
    lengths, visits = [], None
    while True:
        following = found.select("client", "visit", (F.col("step") - 1).alias("step"),
                                 F.element_at("pages", -1).alias("next_page"))
        longer = stored(found.join(following, place).select(*place, F.array_append("pages", F.col("next_page")).alias("pages")),
                        "sequences")
        if visits is None:
            visits = longer.select("client", "visit").distinct().count()
        common = stored(longer.select("client", "visit", "pages").distinct().groupBy("pages")
                        .agg(F.count("*").alias("visits")).where(F.col("visits") * 100 >= visits * least_share_pct),
                        "common-sequences")
        lengths.append(common)
        if common.isEmpty():
            return reduce(DataFrame.union, lengths).withColumn("share_pct", F.col("visits") * 100.0 / max(visits, 1))
        found = longer.join(common, "pages", "left_semi")


def common_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sequences found in at least 1% of the visits that have two or more pages."""
    return common_sequences(journey_steps(read_table(spark, tables_dir, "access_log")))


# Reference SQL (DuckDB) over a view named access_log.

COMMON_JOURNEYS_SQL = """
WITH lines AS (
    SELECT DISTINCT ip, user_agent, string_split(path, '?')[1] AS page,
           try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS seen_at
    FROM access_log
    WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
), marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY ip, user_agent ORDER BY seen_at) + INTERVAL 30 MINUTE AS paused
    FROM lines WHERE seen_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE paused) OVER (PARTITION BY ip, user_agent ORDER BY seen_at) AS visit FROM marked
), turned AS (
    SELECT *, page IS DISTINCT FROM lag(page) OVER (PARTITION BY ip, user_agent, visit ORDER BY seen_at, page) AS turned
    FROM numbered
), journeys AS (
    SELECT row_number() OVER () AS id, list(page ORDER BY seen_at, page) AS pages
    FROM turned WHERE turned GROUP BY ip, user_agent, visit HAVING COUNT(*) > 1
), starts AS (
    SELECT id, pages, unnest(range(1, len(pages))) AS a FROM journeys
), slices AS (
    SELECT id, pages, a, unnest(range(a + 1, len(pages) + 1)) AS b FROM starts
)
SELECT pages, COUNT(*) AS visits, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM journeys) AS share_pct
FROM (SELECT DISTINCT id, pages[a:b] AS pages FROM slices)
GROUP BY pages HAVING COUNT(*) * 100 >= (SELECT COUNT(*) FROM journeys)
"""
