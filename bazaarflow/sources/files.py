"""File sources and sinks: CSV kept as text, CSV with a byte-order mark,
Parquet, a one-object JSON file, and read-back checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


# Writes that keep white space, quotes, backslashes and line breaks of every value.
FAITHFUL = {"header": True, "encoding": "UTF-8", "escape": '"', "emptyValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A file with line breaks in values is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None,
                  multi_line: bool = False) -> DataFrame:
    """Read a headed CSV with every field as text; empty fields stay empty strings.

    A leading byte-order mark is removed from the first header name.
    ``multi_line`` reads values with line breaks, one task per file.
    """
    df = (spark.read.options(**FAITHFUL).option("inferSchema", False)
          .option("nullValue", None).option("multiLine", multi_line).csv(path))
    renamed = {c: c.lstrip(BOM) for c in df.columns if c.startswith(BOM)}
    if renamed:
        df = df.withColumnsRenamed(renamed)
    # Spark reads an empty field as NULL; the text view keeps it as ''.
    df = df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    return df.select(columns) if columns else df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headed CSV against a declared schema; empty fields are missing.

    Values keep their white space, quotes and line breaks; a header that
    differs from the schema is an error.
    """
    df = (spark.read.options(**FAITHFUL, lineSep="\n", multiLine=True, enforceSchema=False)
          .schema(schema).csv(path))
    texts = [f.name for f in df.schema if f.dataType == T.StringType()]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV folder; fails if `path` exists."""
    df.write.options(**FAITHFUL, quoteAll=True).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def write_csv_with_bom(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed UTF-8 CSV folder whose header starts with U+FEFF.

    Spark writes the header once per part file; prefixing the first column
    name puts the mark at the start of every part, so each part opens
    correctly in spreadsheet tools and reads back with the right names.
    """
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first) if df.columns else df
    # Dates and timestamps written as ISO text keep their meaning on read-back.
    (out.write.mode("overwrite").options(**FAITHFUL)
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object file (one part)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_back_counts(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Row and column count of what was written at ``path``."""
    if fmt == "parquet":
        back = spark.read.parquet(path)
    elif fmt == "csv":
        back = read_csv_text(spark, path, multi_line=True)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return back.agg(F.count(F.lit(1)).alias("rows_read")).withColumn(
        "columns_read", F.lit(len(back.columns)).cast("int"))


def query_frames(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames bound by name (``{name}`` in the text), no global views.

    With ``read_csv_text`` or ``read_csv_typed`` as inputs this queries a
    CSV in place: the scan stays lazy and Catalyst prunes its columns.
    """
    return spark.sql(sql, **frames)


def read_json_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """JSON page envelopes from files as ``(page_id, source_file, body)`` rows.

    JSON Lines (one envelope per line) split across tasks; whole-file JSON
    (``multi_line=True``) is read one file per row, so it scales by file
    count.  ``page_id`` is unique within the read (partition-based, no
    global ordering of pages).
    """
    raw = spark.read.text(path, wholetext=multi_line).select(F.col("value").alias("body"))
    return (raw.filter(F.length(F.trim("body")) > 0)
            .select(F.monotonically_increasing_id().alias("page_id"),
                    F.input_file_name().alias("source_file"), "body"))
