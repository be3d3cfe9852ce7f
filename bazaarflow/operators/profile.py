"""Profiling: shape, per-column statistics, null counts and frequencies.

Every profile is a single aggregate over the table (one scan), reshaped
to long form with ``unpivot``/``stack`` on the one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.quantiles import approx_quantile, quantiles_by


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name, non-null count, table row count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(cols)])
    stack = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', {i + 1}, '{df.schema[c].dataType.simpleString()}', __nn{i}"
        for i, c in enumerate(cols))
    return counts.selectExpr(
        f"stack({len(cols)}, {stack}) as (column_name, position, data_type, non_null)",
        "__rows as row_count",
    ).select("column_name", F.col("position").cast("int"), "data_type", "non_null", "row_count")


def profile_numeric(df: DataFrame, cols: list[str], approx_rank_error: float | None = None) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column.

    Moments come from one aggregate.  Quartiles are exact (interpolated,
    from per-value counts so no task merges a whole column) unless
    ``approx_rank_error`` is given, in which case a sketch in the same
    aggregate supplies them.
    """
    probs = ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))
    if approx_rank_error is None:
        exact = quantiles_by(df, [], {f"{n}_{i}": (c, p) for i, c in enumerate(cols) for p, n in probs})

        def q(i, c, p, n):
            return exact.select(f"{n}_{i}").scalar()
    else:
        def q(i, c, p, n):
            return approx_quantile(c, p, approx_rank_error)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"),
            F.min(c).cast("double").alias("min"),
            *[q(i, c, p, n).alias(n) for p, n in probs],
            F.max(c).cast("double").alias("max"),
        ).alias(f"s{i}"))
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(cols))])).alias("s")).select("s.*")


def profile_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count per column, in column order."""
    cols = cols or df.columns
    one = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")


def value_counts(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Frequency of each value, null included as its own row."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
