"""Product load: validate fetched product records, normalise categories,
write valid rows as CSV and Parquet, quarantine rejects, write counts.

Validation is a single projection that evaluates every rule on every row
and keeps all failures, so the load never stops on a bad record and the
quarantine explains each reject.  The only shuffle-free path from read to
write: scan, project, filter, write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.functions import normalize_lower
from bazaarflow.operators.validate import FieldCheck, collect_errors, split_valid
from bazaarflow.plans.fetch import outcomes
from bazaarflow.session import run_dir, stored
from bazaarflow.sources import read_table, write_csv_with_bom, write_parquet

VALID_COLUMNS = ["id", "name", "category", "price", "fetched_at"]


def product_checks() -> list[FieldCheck]:
    """Rules per field, first failing code wins: missing, then length/empty/range."""
    id_, name, cat, price = F.col("id"), F.col("name"), F.col("category"), F.col("price")
    return [
        FieldCheck("category").fail_when("missing", cat.isNull())
        .fail_when("empty", F.length(normalize_lower(cat)) == 0),
        FieldCheck("id").fail_when("missing", id_.isNull()).fail_when("range", id_ <= 0),
        FieldCheck("name").fail_when("missing", name.isNull()).fail_when("length", F.length(name) < 1),
        FieldCheck("price").fail_when("missing", price.isNull())
        .fail_when("range", F.isnan(price) | (price <= 0)),
    ]


def check_records(records: DataFrame) -> DataFrame:
    """Raw rows plus an ``errors`` array (empty when the row is valid)."""
    return records.withColumn("errors", collect_errors(product_checks()))


def normalize_valid(valid_raw: DataFrame) -> DataFrame:
    return valid_raw.select("id", "name", normalize_lower("category").alias("category"),
                            "price", "fetched_at")


def split_products(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, invalid = split_valid(check_records(records))
    return normalize_valid(valid), invalid


def newest_products(records: DataFrame) -> DataFrame:
    """The latest valid record of every product; of several at one time the greatest."""
    newest = F.max(F.struct("fetched_at", "name", "category", "price"))
    return (split_products(records)[0].groupBy("id").agg(newest.alias("newest"))
            .select("id", "newest.name", "newest.category", "newest.price", "newest.fetched_at"))


def versions(records: DataFrame) -> DataFrame:
    """Every state that a product's name, category and price were in, and from when until when.

    Rows that repeat the state before them are dropped first, so that a version
    is one row.  A return to an earlier state is a new version.
    """
    state = F.struct("name", "category", "price")
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    fetched = split_products(records)[0].groupBy("id", "fetched_at").agg(F.max(state).alias("state"))
    return (fetched.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
            .select("id", F.row_number().over(by_time).alias("version"), "state.*", F.col("fetched_at").alias("valid_from"),
                    F.lead("fetched_at").over(by_time).alias("valid_to")))


def load_products(spark: SparkSession, records: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write valid rows (CSV with BOM and Parquet) and rejects; return outputs and counts.

    The checked table is stored once, so the three writes and the
    counts read one materialised copy instead of re-validating the input.
    """
    checked = stored(check_records(records), "checked-products")
    valid_raw, invalid = split_valid(checked)
    valid = normalize_valid(valid_raw)
    base = out_dir.rstrip("/")
    write_csv_with_bom(valid, f"{base}/products_csv")
    write_parquet(valid, f"{base}/products_parquet")
    write_parquet(invalid, f"{base}/rejects")
    saved = spark.read.parquet(f"{base}/products_parquet")
    counts = checked.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.size("errors") == 0).alias("valid"),
        F.count_if(F.size("errors") > 0).alias("invalid"),
    ).withColumn("rows_saved", saved.agg(F.count(F.lit(1))).scalar())
    write_parquet(counts, f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    return {"valid": saved, "rejects": spark.read.parquet(f"{base}/rejects"), "counts": counts}


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_records")


def product_etl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = load_products(spark, _records(spark, tables_dir), out_dir or run_dir(spark, "product_etl"))
    return out["valid"]


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's past and present name, category and price with the time each held."""
    return versions(_records(spark, tables_dir))


def product_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows failing validation, raw values kept, with every error."""
    return split_products(_records(spark, tables_dir))[1]


def product_validation_counts(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    out = load_products(spark, _records(spark, tables_dir), out_dir or run_dir(spark, "product_etl"))
    return out["counts"]


def follow_products(fetch_log: DataFrame, records: DataFrame) -> DataFrame:
    """How far each product came: loaded, rejected, lost (fetched, no record) or failed."""
    asked = outcomes(fetch_log).select(
        "item_id", F.lit(True).alias("requested"), F.col("succeeded").alias("fetched"),
        F.lit(0).cast("long").alias("records"), F.lit(0).cast("long").alias("valid_records"))
    arrived = check_records(records).groupBy(F.col("id").alias("item_id")).agg(
        F.lit(False).alias("requested"), F.lit(False).alias("fetched"),
        F.count(F.lit(1)).alias("records"), F.count_if(F.size("errors") == 0).alias("valid_records"))
    stage = (F.when(F.col("valid_records") > 0, "loaded").when(F.col("records") > 0, "rejected")
             .when(F.col("fetched"), "lost").otherwise("failed"))
    return (asked.union(arrived).groupBy("item_id")
            .agg(F.bool_or("requested").alias("requested"), F.bool_or("fetched").alias("fetched"),
                 F.sum("records").alias("records"), F.sum("valid_records").alias("valid_records"))
            .withColumn("stage", stage))


def product_collection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow every product through the collection; also writes the products per stage."""
    base = (out_dir or run_dir(spark, "product_collection")).rstrip("/")
    followed = follow_products(read_table(spark, tables_dir, "fetch_log"), _records(spark, tables_dir))
    write_parquet(followed, f"{base}/products")
    products = spark.read.parquet(f"{base}/products")
    write_parquet(products.groupBy("stage").agg(F.count(F.lit(1)).alias("products")), f"{base}/stages")
    return products
