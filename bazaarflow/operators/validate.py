"""Record validation as column expressions.

A rule set is a list of per-field checks.  Each check is an ordered list
of ``(code, failed)`` pairs; the first pair whose condition is true names
the field's error, so a field reports at most one error.  All checks of a
row are evaluated in one projection and gathered into an
``errors array<struct<field, code>>`` column, sorted by field; rows with
an empty array are valid.  Nothing leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR_TYPE = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("code", T.StringType()),
]))


@dataclass
class FieldCheck:
    """Ordered failure conditions for one field (a dotted path)."""

    name: str
    failures: list[tuple[str, Column]] = field(default_factory=list)

    def fail_when(self, code: str, condition: Column) -> "FieldCheck":
        self.failures.append((code, condition))
        return self

    def error(self) -> Column:
        """``struct(field, code)`` for the first failing condition, else null.

        A null condition counts as a failure, so a check that cannot be
        evaluated never lets a value through.
        """
        expr = None
        for code, cond in self.failures:
            hit = F.coalesce(cond, F.lit(True))
            value = F.struct(F.lit(self.name).alias("field"), F.lit(code).alias("code"))
            expr = F.when(hit, value) if expr is None else expr.when(hit, value)
        return expr if expr is not None else F.lit(None).cast(ERROR_TYPE.elementType)


def collect_errors(checks: list[FieldCheck], extra: list[Column] | None = None) -> Column:
    """All field errors of a row, nulls removed, sorted by field then code."""
    parts = [c.error() for c in checks]
    arr = F.array_compact(F.array(*parts)) if parts else F.array().cast(ERROR_TYPE)
    for more in extra or []:
        arr = F.concat(arr, F.coalesce(more, F.array().cast(ERROR_TYPE)))
    return F.array_sort(arr)


def split_valid(df: DataFrame, errors_col: str = "errors") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the errors column, invalid rows with it)."""
    valid = df.filter(F.size(errors_col) == 0).drop(errors_col)
    invalid = df.filter(F.size(errors_col) > 0)
    return valid, invalid


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required column names absent from ``df``, sorted."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail naming the sorted missing columns."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df
