"""Complete not-modified web captures from the latest earlier full response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may renew.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, fragment, default port or
    final slash, lower-case host, sorted parameters."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^https?://", ""), "#.*$", "")
    page = F.substring_index(bare, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(page, "/", 1)), r":(80|443)$", "")
    path = F.rtrim(F.substr(page, F.char_length(F.substring_index(page, "/", 1)) + 1), F.lit("/"))
    query = F.array_join(F.array_sort(F.split(F.substr(bare, F.char_length(page) + 2), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _named(headers: str) -> Column:
    """Headers under lower-case names; of names that differ only in case the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array())
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    return F.map_from_entries(F.transform(
        F.filter(entries, lambda e, k: F.array_position(names, F.lower(e["key"])) == k + 1),
        lambda e: F.struct(F.lower(e["key"]), e["value"])))


def resolve_revisits(captures: DataFrame, period: str = "hour") -> DataFrame:
    """Find the full response behind each not-modified capture.

    `captures` needs record_id, url, captured_at (timestamp), status and
    headers (map).  A capture with status 304 refers to the latest capture with
    status 200 of the same canonical URL before it, by time and then record_id.
    Returns one row per such capture: record_id, url (canonical), captured_at,
    response_id, outcome and headers.  The outcome is `resolved`; `changed` if
    entity tags, or without them modification dates, differ; `unchecked` if
    there is none to compare; or `missing` without an earlier response.
    Headers are those of the response, with what the capture may renew; they
    are its own unless resolved.  Rows without url or time are `missing`.

    Rows are searched within periods of time, and the last response of each
    period is handed on, so that a page captured very often spreads over tasks.
    """
    page = F.when(F.col("status") == 200, F.struct("record_id", "headers"))
    rows = (captures.where("status IN (200, 304)")
            .select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status",
                    _named("headers").alias("headers"))
            .withColumn("period", F.date_trunc(period, "captured_at")).withColumn("page", page))
    within = Window.partitionBy("url", "period").orderBy("captured_at", "record_id")
    before = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (rows.groupBy("url", "period")
                 .agg(F.max_by("page", F.when(F.col("page").isNotNull(),
                                              F.struct("captured_at", "record_id"))).alias("latest"))
                 .withColumn("earlier", F.last("latest", ignorenulls=True).over(before))
                 .where("earlier IS NOT NULL").select("url", "period", "earlier"))
    found = (rows.withColumn("inside", F.last("page", ignorenulls=True).over(
                 within.rowsBetween(Window.unboundedPreceding, -1)))
             .where("status = 304").join(handed_on, ["url", "period"], "left")
             .withColumn("page", F.coalesce("inside", "earlier")))

    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    tags = weak(F.col("headers")["etag"]) == weak(F.col("page.headers")["etag"])
    dates = F.col("headers")["last-modified"] == F.col("page.headers")["last-modified"]
    same = F.coalesce(tags, dates)
    known = F.col("page").isNotNull() & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    outcome = (F.when(~known, "missing").when(same.isNull(), "unchecked")
               .when(same, "resolved").otherwise("changed"))
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter("page.headers", lambda name, _: ~F.map_contains_key(renewed, name))
    return found.select(
        "record_id", "url", "captured_at", F.when(known, F.col("page.record_id")).alias("response_id"),
        outcome.alias("outcome"),
        F.when(outcome == "resolved", F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers"))
