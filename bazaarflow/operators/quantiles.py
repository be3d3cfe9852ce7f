"""Quantiles.

Exact quantiles use Spark's ``percentile`` aggregate, whose buffer is a
map from distinct value to count: memory follows the number of distinct
values of a group, not its rows.  ``quantiles_by`` counts values per
group first, so hot groups are spread over many reducers.  Where distinct
values grow with the data, the ``approx_*`` variants use
``percentile_approx`` (a mergeable sketch) with a stated rank error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.session import stored


def exact_quantile(col, p: float) -> Column:
    """Linearly interpolated quantile at position ``p * (n - 1)`` of the sorted values."""
    return F.percentile(F.col(col) if isinstance(col, str) else col, F.lit(p))


def exact_median(col) -> Column:
    return F.median(F.col(col) if isinstance(col, str) else col)


def accuracy_for_rank_error(rank_error: float) -> int:
    """``percentile_approx`` accuracy guaranteeing a rank error below ``rank_error * n``."""
    return int(math.ceil(2.0 / rank_error))


def approx_quantile(col, p: float, rank_error: float = 0.001) -> Column:
    """A value of the column whose rank lies within ``rank_error * n`` of ``p * n``."""
    return F.percentile_approx(F.col(col) if isinstance(col, str) else col, F.lit(p),
                               F.lit(accuracy_for_rank_error(rank_error))).cast("double")


def quantiles_by(df: DataFrame, keys: list[str], specs: dict[str, tuple[str, float]]) -> DataFrame:
    """Exact interpolated quantiles per group, safe for hot groups.

    ``specs`` maps an output name to ``(column, p)``.  Values are first
    counted per ``(keys, column, value)``: that aggregate combines map-side
    and spreads one group over many reducers by value, so no task ever
    merges every partial buffer of a hot group.  The quantiles are then
    taken over the (much smaller) value-count table with ``percentile``'s
    frequency argument, which is exactly the quantile of the raw values.
    With ``keys=[]`` the result is one row over the whole table.
    """
    cols = sorted({c for c, _ in specs.values()})
    pairs = F.array(*[F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__v"))
                      for c in cols])
    counts = (df.select(*keys, F.inline(pairs))
              .filter(F.col("__v").isNotNull())
              .groupBy(*keys, "__col", "__v").agg(F.count(F.lit(1)).alias("__n")))
    aggs = [F.percentile(F.when(F.col("__col") == c, F.col("__v")), F.lit(p), F.col("__n")).alias(name)
            for name, (c, p) in specs.items()]
    return counts.groupBy(*keys).agg(*aggs)


def quantile_by_ranges(counts: DataFrame, key: str, value: str, n: str, p: float) -> DataFrame:
    """The exact interpolated quantile of each key, where nearly all values differ.

    ``counts`` has each key and value once, and in ``n`` how often it occurs.
    Values are dealt in ranges.  The ranges' totals show which of them holds the
    rank in question, and only its values are counted through, so no task ever
    sees all values of a key.
    """
    dealt = stored(counts.select(key, value, n).repartitionByRange(key, value)
                   .withColumn("range", F.spark_partition_id()), "value-ranges")
    ranges = Window.partitionBy(key)
    up_to = F.sum("held").over(ranges.orderBy("range"))
    rank = p * (F.sum("held").over(ranges) - 1)
    totals = (dealt.groupBy(key, "range").agg(F.sum(n).alias("held"))
              .select(key, "range", (up_to - F.col("held")).alias("before"), up_to.alias("up_to"), rank.alias("rank"))
              .where("before <= ceil(rank) AND up_to > floor(rank)"))
    upper = F.col("before") + F.sum(n).over(Window.partitionBy(key, "range").orderBy(value))
    at = lambda place: F.min(F.when(F.col("upper") > place, F.col(value)))
    low, high = at(F.floor("rank")), at(F.ceil("rank"))
    return (dealt.join(totals, [key, "range"]).withColumn("upper", upper)
            .groupBy(key).agg(low.alias("low"), high.alias("high"), F.first("rank").alias("rank"))
            .select(key, (F.col("low") + (F.col("rank") - F.floor("rank")) * (F.col("high") - F.col("low"))).alias("quantile")))
