"""Join-shaped operators.

Per-group statistics are stored first: Spark then knows their size in
bytes and broadcasts them only below its limit, else it shuffles.
Whole-table statistics are attached with scalar subqueries, which Catalyst
evaluates once and inlines, instead of joining a one-row table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.session import stored

def measured(small: DataFrame) -> DataFrame:
    """A derived table that joins by its real size, and is computed once."""
    return stored(small, "lookup")


def require_unique_keys(df: DataFrame, keys: list[str], what: str = "lookup table") -> None:
    """Fail when any key combination occurs more than once."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dup)
        raise ValueError(f"{what} repeats keys {keys}: {shown}")


def lookup_join(df: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Many-to-one join to a code table; fails if the code table repeats a key."""
    keys = [on] if isinstance(on, str) else list(on)
    require_unique_keys(dim, keys)
    return df.join(dim, on=keys, how=how)


def attach_group_stats(df: DataFrame, keys: list[str] | str, stats: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates to every row of ``df``.

    Groups are aggregated with partial (map-side) aggregation, so a hot
    key costs one buffer per task; the small result is joined back.  Rows
    with a null key get null statistics.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_group = df.filter(not_null).groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in stats.items()])
    return df.join(measured(per_group), on=keys, how="left")


def null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join where null keys match null keys; keys are coalesced."""
    lk = {k: f"__l_{k}" for k in keys}
    rk = {k: f"__r_{k}" for k in keys}
    l2 = left.withColumnsRenamed(lk)
    r2 = right.withColumnsRenamed(rk)
    cond = reduce(lambda a, b: a & b, [F.col(lk[k]).eqNullSafe(F.col(rk[k])) for k in keys])
    joined = l2.join(r2, on=cond, how="full")
    keyed = joined.withColumns({k: F.coalesce(F.col(lk[k]), F.col(rk[k])) for k in keys})
    return keyed.drop(*lk.values(), *rk.values())


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed top-k
    (TakeOrderedAndProject); the rank window then runs over k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pivot_complete(df: DataFrame, row_col: str, col_col: str, value_col: str,
                   out_col: str, fill=0) -> DataFrame:
    """Long table of every present row label with every present column label.

    ``df`` holds at most one row per pair (an aggregate); absent pairs get
    ``fill``.  Labels stay values of any type, so they may differ in case
    only or hold any character.
    """
    cells = measured(df.select(F.struct(row_col).alias("row"), F.struct(col_col).alias("col"), value_col))
    labels = cells.agg(F.collect_set("col")).scalar()
    grid = cells.select("row").distinct().withColumn("labels", labels).select("row", F.explode("labels").alias("col"))
    return grid.join(cells, ["row", "col"], "left").select(
        f"row.{row_col}", f"col.{col_col}", F.coalesce(value_col, F.lit(fill)).alias(out_col))


def compare_tables(left: DataFrame, right: DataFrame, keys: list[str], exact: list[str],
                   approx: list[str], rel_tol: float = 1e-5, abs_tol: float = 1e-8) -> DataFrame:
    """Align two keyed results (null keys match) and flag, per key, whether they agree.

    ``exact`` columns must be equal (null-safe); ``approx`` columns may
    differ by ``abs_tol + rel_tol * |right|`` or both be null.  A key
    present on one side only never matches.  Output columns are the keys,
    ``<col>_a`` / ``<col>_b`` for each compared column, and ``matches``.
    """
    cols = exact + approx
    a = left.select(*keys, *[F.col(c).alias(f"{c}_a") for c in cols], F.lit(True).alias("__in_a"))
    b = right.select(*keys, *[F.col(c).alias(f"{c}_b") for c in cols], F.lit(True).alias("__in_b"))
    both = null_safe_full_join(a, b, keys)
    ok = F.col("__in_a").isNotNull() & F.col("__in_b").isNotNull()
    for c in exact:
        ok = ok & F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b"))
    for c in approx:
        x, y = F.col(f"{c}_a"), F.col(f"{c}_b")
        close = (x.isNull() & y.isNull()) | (F.abs(x - y) <= F.lit(abs_tol) + F.lit(rel_tol) * F.abs(y))
        ok = ok & F.coalesce(close, F.lit(False))
    return both.select(*keys, *[f"{c}_{s}" for c in cols for s in ("a", "b")],
                       F.coalesce(ok, F.lit(False)).alias("matches"))
