"""User API pages: unnest JSON envelopes and validate every user record.

Each page body is parsed once into ``struct<status, count, results
array<variant>>`` and exploded with its 1-based position.  Records stay
semi-structured (VARIANT) so "absent", "null" and "wrong kind" remain
distinguishable.  Field values and their kinds are extracted in one
projection; the rules then run as column expressions over those columns,
each field reporting its first failure: missing, type, range, length,
format, choice.  Valid records are converted to typed columns, invalid
ones are quarantined with every error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.functions import normalize_lower, parse_decimal, parse_iso_date, strip_ws
from bazaarflow.operators.validate import ERROR_TYPE, FieldCheck, collect_errors, split_valid
from bazaarflow.session import ensure_checkpoint_dir, run_dir, stored
from bazaarflow.sources import read_table, write_parquet

ENVELOPE_SCHEMA = "struct<status string, count bigint, results array<variant>>"
# Allowed profile countries and tiers, compared with exact case.
COUNTRIES = ["KR", "US", "JP", "DE"]
TIERS = ["free", "pro", "enterprise"]
# Text spellings accepted as booleans (compared case-insensitively).
TRUE_WORDS = ["1", "t", "true", "y", "yes", "on"]
FALSE_WORDS = ["0", "f", "false", "n", "no", "off"]
# Variant type words of whole numbers and of numbers that may carry a fraction.
INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
FRACTION_KINDS = ["DECIMAL", "DOUBLE", "FLOAT"]
TOP_FIELDS = ["id", "username", "email", "age", "is_active", "signup_date", "profile", "tags"]
PROFILE_FIELDS = ["country", "tier", "score"]
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def unnest_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``results``, numbered from 1."""
    env = pages.select("page_id", F.from_json("body", ENVELOPE_SCHEMA).alias("env"))
    return env.select(
        "page_id", F.col("env.status").alias("page_status"),
        F.col("env.count").alias("declared_count"),
        F.posexplode("env.results").alias("pos", "rec"),
    ).select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
             "page_status", "declared_count", "rec")


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body does not parse as an envelope, kept as fetched."""
    env = F.from_json("body", f"{ENVELOPE_SCHEMA[:-1]}, broken string>", {"columnNameOfCorruptRecord": "broken"})
    return (pages.withColumn("env", env)
            .where("env IS NULL OR (env.broken IS NOT NULL AND env.results IS NULL)")
            .select("page_id", "body", F.lit("unreadable").alias("error")))


# ---------------------------------------------------------------- extraction

def _kind(v: Column) -> Column:
    """Leading type word of a variant: BIGINT, DECIMAL, STRING, OBJECT, ARRAY, VOID..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _extract(rec: DataFrame) -> DataFrame:
    """Field variants and kinds as columns; a missing field has a null kind."""
    cols = [F.col("page_id"), F.col("position"), F.col("rec")]
    for f in TOP_FIELDS:
        cols.append(F.try_variant_get("rec", f"$.{f}", "variant").alias(f"v_{f}"))
    for f in PROFILE_FIELDS:
        cols.append(F.try_variant_get("rec", f"$.profile.{f}", "variant").alias(f"v_p_{f}"))
    step = rec.select(*cols)
    kinds = {f"k_{n[2:]}": _kind(F.col(n)) for n in step.columns if n.startswith("v_")}
    return step.withColumns(kinds)


def _missing(k: str) -> Column:
    return F.col(k).isNull() | (F.col(k) == "VOID")


def _as_integer(v: str, k: str) -> Column:
    """Integer value when the JSON is an integer, an integral number or integer text."""
    kind = F.col(k)
    as_double = F.try_variant_get(v, "$", "double")
    text = strip_ws(F.try_variant_get(v, "$", "string"))
    return (F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
            .when(kind.isin(*FRACTION_KINDS) & (as_double == F.rint(as_double))
                  & (F.abs(as_double) < F.lit(9.2e18)), as_double.cast("long"))
            .when((kind == "STRING") & text.rlike(_INTEGER_TEXT), text.try_cast("long")))


def _as_number(v: str, k: str) -> Column:
    kind = F.col(k)
    return (F.when(kind.isin(*INTEGER_KINDS, *FRACTION_KINDS), F.try_variant_get(v, "$", "double"))
            .when(kind == "STRING", parse_decimal(F.try_variant_get(v, "$", "string"))))


def _as_boolean(v: str, k: str) -> Column:
    kind = F.col(k)
    num = F.try_variant_get(v, "$", "double")
    word = F.lower(F.try_variant_get(v, "$", "string"))
    return (F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(kind.isin(*INTEGER_KINDS, *FRACTION_KINDS) & num.isin(0.0, 1.0), num == 1.0)
            .when((kind == "STRING") & word.isin(*TRUE_WORDS), F.lit(True))
            .when((kind == "STRING") & word.isin(*FALSE_WORDS), F.lit(False)))


def _as_text(v: str, k: str) -> Column:
    return F.when(F.col(k) == "STRING", F.try_variant_get(v, "$", "string"))


def convert(rec: DataFrame) -> DataFrame:
    """Extracted fields converted to their target types (null where not convertible)."""
    x = _extract(rec)
    tags = F.when(F.col("k_tags") == "ARRAY", F.try_variant_get("v_tags", "$", "array<variant>"))
    return x.withColumns({
        "c_id": _as_integer("v_id", "k_id"),
        "c_age": _as_integer("v_age", "k_age"),
        "c_username": _as_text("v_username", "k_username"),
        "c_email_raw": _as_text("v_email", "k_email"),
        "c_is_active": _as_boolean("v_is_active", "k_is_active"),
        "c_signup_text": _as_text("v_signup_date", "k_signup_date"),
        "c_country": _as_text("v_p_country", "k_p_country"),
        "c_tier": _as_text("v_p_tier", "k_p_tier"),
        "c_score": _as_number("v_p_score", "k_p_score"),
        "c_tags": tags,
    }).withColumns({
        "c_email": normalize_lower("c_email_raw"),
        "c_signup_date": parse_iso_date("c_signup_text"),
    })


# ---------------------------------------------------------------- rules

def user_checks() -> list[FieldCheck]:
    c = F.col
    profile_ok = F.coalesce(c("k_profile") == "OBJECT", F.lit(False))
    checks = [
        FieldCheck("id").fail_when("missing", _missing("k_id"))
        .fail_when("type", c("c_id").isNull()).fail_when("range", c("c_id") <= 0),
        FieldCheck("username").fail_when("missing", _missing("k_username"))
        .fail_when("type", c("c_username").isNull())
        .fail_when("length", F.length("c_username") < 1),
        FieldCheck("email").fail_when("missing", _missing("k_email"))
        .fail_when("type", c("c_email_raw").isNull())
        .fail_when("format", ~c("c_email").contains("@")),
        FieldCheck("age").fail_when("missing", _missing("k_age"))
        .fail_when("type", c("c_age").isNull())
        .fail_when("range", (c("c_age") < 0) | (c("c_age") > 120)),
        FieldCheck("is_active").fail_when("missing", _missing("k_is_active"))
        .fail_when("type", c("c_is_active").isNull()),
        FieldCheck("signup_date").fail_when("missing", _missing("k_signup_date"))
        .fail_when("type", c("c_signup_text").isNull())
        .fail_when("format", c("c_signup_date").isNull()),
        FieldCheck("profile").fail_when("missing", _missing("k_profile"))
        .fail_when("type", ~profile_ok),
        FieldCheck("tags").fail_when("missing", _missing("k_tags"))
        .fail_when("type", c("c_tags").isNull()),
    ]
    nested = [
        FieldCheck("profile.country").fail_when("missing", _missing("k_p_country"))
        .fail_when("type", c("c_country").isNull())
        .fail_when("choice", ~c("c_country").isin(*COUNTRIES)),
        FieldCheck("profile.tier").fail_when("missing", _missing("k_p_tier"))
        .fail_when("type", c("c_tier").isNull())
        .fail_when("choice", ~c("c_tier").isin(*TIERS)),
        FieldCheck("profile.score").fail_when("missing", _missing("k_p_score"))
        .fail_when("type", c("c_score").isNull())
        .fail_when("range", (c("c_score") < 0) | (c("c_score") > 100)),
    ]
    # Profile members are only checked when the profile itself is an object.
    for check in nested:
        check.failures = [(code, profile_ok & cond) for code, cond in check.failures]
    return checks + nested


def _tag_errors() -> Column:
    """``tags.N`` type errors for non-text elements of a list of tags."""
    per_element = F.transform(
        F.coalesce(F.col("c_tags"), F.array().cast("array<variant>")),
        lambda x, i: F.when(F.coalesce(F.schema_of_variant(x) != "STRING", F.lit(True)),
                            F.struct(F.concat(F.lit("tags."), i.cast("string")).alias("field"),
                                     F.lit("type").alias("code"))))
    return F.filter(per_element, lambda e: e.isNotNull()).cast(ERROR_TYPE)


def check_records(pages: DataFrame) -> DataFrame:
    """Every record with converted fields and its sorted ``errors`` array."""
    converted = convert(unnest_pages(pages))
    return converted.withColumn("errors", collect_errors(user_checks(), extra=[_tag_errors()]))


def valid_users(checked: DataFrame) -> DataFrame:
    valid, _ = split_valid(checked)
    return valid.select(
        "page_id", "position", F.col("c_id").alias("id"),
        F.col("c_username").alias("username"), F.col("c_email").alias("email"),
        F.col("c_age").alias("age"), F.col("c_is_active").alias("is_active"),
        F.col("c_signup_date").alias("signup_date"), F.col("c_country").alias("country"),
        F.col("c_tier").alias("tier"), F.col("c_score").alias("score"),
        F.transform("c_tags", lambda x: F.try_variant_get(x, "$", "string")).alias("tags"))


def quarantine(checked: DataFrame) -> DataFrame:
    _, invalid = split_valid(checked)
    return invalid.select("page_id", "position", F.col("c_id").alias("record_id"),
                          F.to_json("rec").alias("record"), "errors")


def error_rows(checked: DataFrame) -> DataFrame:
    return checked.select("page_id", "position", F.col("c_id").alias("record_id"),
                         F.explode("errors").alias("e")).select(
        "page_id", "position", "e.field", "e.code", "record_id")


def counts(checked: DataFrame) -> DataFrame:
    return checked.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.size("errors") == 0).alias("valid_records"),
        F.count_if(F.size("errors") > 0).alias("invalid_records"),
        F.coalesce(F.sum(F.size("errors")), F.lit(0)).cast("long").alias("error_count"))


# ---------------------------------------------------------------- jobs over a table folder

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_pages")


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of each user page, numbered from 1, with the envelope fields."""
    rec = unnest_pages(_pages(spark, tables_dir))
    return rec.select("page_id", "position", "page_status", "declared_count",
                      F.to_json("rec").alias("record"))


def user_validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failing field of each invalid user record."""
    return error_rows(check_records(_pages(spark, tables_dir)))


def user_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid user records as raw JSON with all their errors."""
    return quarantine(check_records(_pages(spark, tables_dir)))


def user_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read, valid, invalid, and field errors."""
    return counts(check_records(_pages(spark, tables_dir)))


def country_tier_summary(valid: DataFrame) -> DataFrame:
    """Valid users per country and tier: users, active users, mean score, mean age."""
    return valid.groupBy("country", "tier").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_active")).alias("active_users"),
        F.avg("score").alias("mean_score"),
        F.avg("age").alias("mean_age"))


def user_country_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid users per country and tier with active count, mean score and mean age."""
    return country_tier_summary(valid_users(check_records(_pages(spark, tables_dir))))


def directory(valid: DataFrame, pages: DataFrame) -> DataFrame:
    """The newest valid record of every user, with how many users share its email address."""
    fetched = pages.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))  # a page may be delivered twice
    records = valid.join(fetched, "page_id")
    values = [c for c in valid.columns if c not in ("page_id", "position", "id")]
    users = stored(records.groupBy("id").agg(
        F.max_by(F.struct(*values, F.col("fetched_at").alias("last_seen_at")),
                 F.struct("fetched_at", "page_id", "position")).alias("newest"),
        F.count(F.lit(1)).alias("records")).select("id", "newest.*", "records"), "users")
    sharing = users.groupBy("email").agg(F.count(F.lit(1)).alias("ids_with_email"))
    return users.join(sharing, "email").select("id", *values, "records", "last_seen_at", "ids_with_email")


def user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current entry per user from all fetched pages."""
    pages = _pages(spark, tables_dir)
    return directory(valid_users(check_records(pages)), pages)


def validate_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed valid users, the quarantine and unreadable pages; return the valid users."""
    ensure_checkpoint_dir(spark)
    checked = check_records(_pages(spark, tables_dir)).checkpoint(eager=True)
    base = (out_dir or run_dir(spark, "validate_users")).rstrip("/")
    write_parquet(valid_users(checked), f"{base}/users")
    write_parquet(quarantine(checked), f"{base}/quarantine")
    write_parquet(unreadable_pages(_pages(spark, tables_dir)), f"{base}/unreadable_pages")
    write_parquet(counts(checked), f"{base}/counts")
    return spark.read.parquet(f"{base}/users")
