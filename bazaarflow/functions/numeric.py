"""Numeric expressions: lenient parsing, half-even rounding and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarflow.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction such as ".2"), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col) -> Column:
    """Text to double: trimmed text that is a decimal number, else null.

    The pattern guard keeps out 'NaN', 'Infinity', '12,500', '10%' and
    the like, which a bare cast would accept or reject inconsistently.
    """
    text = strip_ws(_c(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def round_half_even(col, digits: int = 0) -> Column:
    """Round half to even after scaling: ``rint(x * 10^d) / 10^d``.

    Scaling first matches what array libraries do for binary doubles
    (1.015 -> 1.01), unlike a decimal-exact rounding.
    """
    c = _c(col)
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def percent_change(current, previous) -> Column:
    """``(current - previous) / previous * 100``; null when previous is 0 or null."""
    cur, prev = _c(current), _c(previous)
    return F.when(prev != 0, (cur - prev) / prev * F.lit(100.0))


def safe_share_pct(part, whole) -> Column:
    """``part / whole * 100`` and 0 when ``whole`` is 0."""
    p, w = _c(part), _c(whole)
    return F.coalesce(F.when(w != 0, p.cast("double") / w * F.lit(100.0)), F.lit(0.0))
