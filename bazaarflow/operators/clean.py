"""Cleaning operators: nulling, defaults, group and global median fills,
and null-preserving clamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.quantiles import approx_quantile, exact_median, quantiles_by
from bazaarflow.operators.relational import attach_group_stats, measured


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_non_positive(col) -> Column:
    """Values <= 0 become null."""
    c = _c(col)
    return F.when(c > 0, c)


def clip_range(col, lower, upper) -> Column:
    """Clamp to ``[lower, upper]``; null stays null (unlike ``least/greatest``)."""
    c = _c(col)
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    return F.when(c.isNull(), c).when(c < lo, lo).when(c > hi, hi).otherwise(c)


def _median(col, approx_rank_error: float | None) -> Column:
    if approx_rank_error is None:
        return exact_median(col)
    return approx_quantile(col, 0.5, approx_rank_error)


def fill_group_median(df: DataFrame, value_cols: list[str] | str, key_col: str,
                      approx_rank_error: float | None = None) -> DataFrame:
    """Fill nulls of each value column with the median of its ``key_col`` group.

    Rows with a null key keep their nulls.  All medians come from one
    grouped aggregate (one pass, partial aggregation per task) joined back,
    so a hot group never lands in a single window partition.  Medians are
    exact unless ``approx_rank_error`` is given, which bounds the memory of
    groups with very many distinct values.
    """
    cols = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    tmp = {c: f"__median_{c}" for c in cols}
    if approx_rank_error is None:
        medians = quantiles_by(df.filter(F.col(key_col).isNotNull()), [key_col],
                               {tmp[c]: (c, 0.5) for c in cols})
        with_median = df.join(measured(medians), on=key_col, how="left")
    else:
        with_median = attach_group_stats(
            df, key_col, {tmp[c]: _median(c, approx_rank_error) for c in cols})
    return with_median.withColumns(
        {c: F.coalesce(F.col(c), F.col(tmp[c])) for c in cols}).drop(*tmp.values())


def fill_global_median(df: DataFrame, value_col: str,
                       approx_rank_error: float | None = None) -> DataFrame:
    """Fill nulls with the median of the whole column (a scalar subquery)."""
    if approx_rank_error is None:
        median = quantiles_by(df, [], {"m": (value_col, 0.5)}).scalar()
    else:
        median = df.agg(_median(value_col, approx_rank_error)).scalar()
    return df.withColumn(value_col, F.coalesce(F.col(value_col), median))
