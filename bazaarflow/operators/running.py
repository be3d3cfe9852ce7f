"""Running totals along keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 4096  # places summed by one task at once


def running_totals(rows: DataFrame, key: str, place: Column, order: list, values: list[str]) -> DataFrame:
    """Turn ``values`` into totals over the key's rows so far.

    ``place`` is a number that rises with ``order``.  Rows are summed in runs of
    places and the totals of earlier runs added, so that one key may hold any
    share of them.
    """
    rows = rows.withColumn("run", F.floor(place / RUN))
    so_far = Window.partitionBy(key, "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, "run").agg(*(F.sum(v).alias(v) for v in values))
              .select(key, "run", *(F.sum(v).over(earlier).alias(f"{v}_before") for v in values))
              .where(F.col(f"{values[0]}_before").isNotNull()))
    return (rows.join(before, [key, "run"], "left")
            .withColumns({v: F.sum(v).over(so_far) + F.coalesce(f"{v}_before", F.lit(0)) for v in values})
            .drop("run", *(f"{v}_before" for v in values)))
