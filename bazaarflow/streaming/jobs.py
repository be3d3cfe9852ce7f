"""Streaming jobs.

Each job reads its table folder (or a landing folder of Parquet files) as
a file stream, keeps its state in a checkpoint, and runs with an
``availableNow`` trigger: it processes everything present, in as many
micro-batches as ``max_files_per_trigger`` makes, and stops.  Restarting
with the same checkpoint resumes after the last committed batch, so no
row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.functions import round_half_even
from bazaarflow.plans.events import summarize_events
from bazaarflow.plans.fetch import outcome_state, outcomes_from_state
from bazaarflow.plans.logs import dimension_pairs, with_headline_rows
from bazaarflow.plans.products import newest_products
from bazaarflow.plans.running import hourly_sums, price_sums, report_from_price_sums
from bazaarflow.plans.sales import clean_light, report_table, sales_facts
from bazaarflow.session import run_dir
from bazaarflow.sources import table_path
from bazaarflow.streaming.sinks import BATCH_COL, KeyedTable, run_available, write_batch_partition


def _stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """File stream over ``source``: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        # A single file is watched through its folder, matched by name.
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("basePath", folder).parquet(f"{folder}/{glob_escape(name)}")
    return reader.parquet(source)


def glob_escape(name: str) -> str:
    """Hadoop glob matching exactly ``name`` (the last character as a class)."""
    special = set("*?[]{}\\")
    body = "".join("\\" + ch if ch in special else ch for ch in name[:-1])
    return f"{body}[{name[-1]}]"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _keep_current(running: DataFrame, keys: list[str], work_dir: str,
                  after_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Run a streaming aggregate over all that is there and return its current rows.

    ``after_batch`` is called once the batch's changes are in the table.
    """
    base = work_dir.rstrip("/")
    table = KeyedTable(f"{base}/output", keys, running.schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        if after_batch:
            after_batch(table.read(batch.sparkSession, before=batch_id + 1), batch_id)

    query = (running.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(store).trigger(availableNow=True).start())
    run_available(query)
    return table.read(running.sparkSession)


def run_event_summary_stream(spark: SparkSession, source: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-type event counts, sums and means current; return the current table."""
    rows = _stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    return _keep_current(summarize_events(rows), ["event_type"], work_dir)


def run_log_count_stream(spark: SparkSession, source: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the log report's running counts (plus per-address counts) current."""
    rows = _stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    counts = dimension_pairs(rows, with_ip=True).groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("requests"))
    return with_headline_rows(_keep_current(counts, ["dimension", "key"], work_dir))


def run_live_sales_stream(spark: SparkSession, source: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the sales report by category and region current as orders arrive.

    Every batch adds to sums per region, category and price, and the report is
    stored anew from these sums; no order is read twice.
    """
    rows = _stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    report = KeyedTable(f"{work_dir.rstrip('/')}/report", ["section", "key"],
                        report_from_price_sums(price_sums(spark.read.parquet(source))).schema)
    sums = _keep_current(price_sums(rows), ["region", "category", "unit_price"], work_dir,
                         lambda current, batch_id: report.write(report_from_price_sums(current), batch_id))
    return report_from_price_sums(sums)


def run_hourly_sales_stream(spark: SparkSession, source: str, work_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish purchases and refunds per hour while events arrive, however late.

    An hour is published with the first batch that holds one of its sales.  What
    a later batch changes is also written to the table of corrections:
    hour_start and the difference of each figure.
    """
    base = work_dir.rstrip("/")
    running = hourly_sums(_stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger))
    hours = KeyedTable(f"{base}/hours", ["hour_start"], running.schema)
    figures = [c for c in running.columns if c != "hour_start"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        published = hours.read(batch.sparkSession, before=batch_id).withColumnsRenamed({c: f"old_{c}" for c in figures})
        changes = (batch.join(published, "hour_start")
                   .select("hour_start", *((F.col(c) - F.col(f"old_{c}")).alias(c) for c in figures))
                   .where(" OR ".join(f"{c} != 0" for c in figures)))
        write_batch_partition(changes, batch_id, f"{base}/corrections")
        hours.write(batch, batch_id)
        batch.unpersist()

    query = (running.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(publish).trigger(availableNow=True).start())
    run_available(query)
    return hours.read(spark).withColumn("net_amount", round_half_even("net_amount", 2))


def run_report_refresh_stream(spark: SparkSession, source: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Store every order batch, recompute the sales report over all stored rows,
    and write one snapshot per batch; return the newest snapshot.

    The report needs exact medians over every row received, which cannot
    be updated incrementally, so each batch reruns it on the stored rows.
    Both writes overwrite their ``batch_id`` partition: a replayed batch
    replaces its own output.
    """
    schema = spark.read.parquet(source).schema
    base = work_dir.rstrip("/")
    ckpt, received, snapshots = f"{base}/checkpoint", f"{base}/received", f"{base}/snapshots"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, received)
        so_far = spark.read.parquet(received).filter(F.col(BATCH_COL) <= batch_id).drop(BATCH_COL)
        write_batch_partition(report_table(sales_facts(clean_light(so_far))), batch_id, snapshots)

    query = (_stream(spark, source, schema, max_files_per_trigger).writeStream
             .option("checkpointLocation", ckpt).foreachBatch(refresh)
             .trigger(availableNow=True).start())
    run_available(query)
    snaps = spark.read.parquet(snapshots)
    newest = snaps.agg(F.max(BATCH_COL)).scalar()
    return snaps.filter(F.col(BATCH_COL) == newest).drop(BATCH_COL)


def run_fetch_outcome_stream(spark: SparkSession, source: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each product's collection outcome current as attempt rows arrive."""
    rows = _stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    return outcomes_from_state(_keep_current(outcome_state(rows), ["item_id"], work_dir))


def run_catalogue_stream(spark: SparkSession, source: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest valid record of each product current as fetched records arrive."""
    rows = _stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    return _keep_current(newest_products(rows), ["id"], work_dir)


def stream_product_catalogue(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The product catalogue kept current while product_records arrive as a stream."""
    return run_catalogue_stream(spark, table_path(tables_dir, "product_records"),
                                work_dir or run_dir(spark, "stream_product_catalogue"))


def stream_fetch_outcomes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-product collection outcomes kept current while fetch_log attempts arrive as a stream."""
    return run_fetch_outcome_stream(spark, table_path(tables_dir, "fetch_log"),
                                    work_dir or run_dir(spark, "stream_fetch_outcomes"))


def stream_event_summary(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_event_summary_stream(spark, table_path(tables_dir, "shop_events"),
                                    work_dir or run_dir(spark, "stream_event_summary"))


def stream_log_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_log_count_stream(spark, table_path(tables_dir, "access_log"),
                                work_dir or run_dir(spark, "stream_log_counts"))


def stream_report_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_report_refresh_stream(spark, table_path(tables_dir, "shop_orders"),
                                     work_dir or run_dir(spark, "stream_report_refresh"))


def live_sales_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Sales in total, by category and by region, kept current while orders arrive as a stream."""
    return run_live_sales_stream(spark, table_path(tables_dir, "shop_orders"), work_dir or run_dir(spark, "live_sales_report"))


def stream_hourly_sales(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Purchases and refunds per hour, published while events arrive and corrected when some are late."""
    return run_hourly_sales_stream(spark, table_path(tables_dir, "shop_events"),
                                   work_dir or run_dir(spark, "stream_hourly_sales"))
