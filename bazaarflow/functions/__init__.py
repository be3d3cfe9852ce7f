"""Column-expression helpers: text, numbers, dates and distribution tails.

All helpers return ``pyspark.sql.Column`` expressions built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from bazaarflow.functions.text import strip_ws, is_blank, normalize_lower, hour_of_timestamp_text
from bazaarflow.functions.numeric import (
    parse_decimal, round_half_even, percent_change, safe_share_pct,
)
from bazaarflow.functions.dates import parse_iso_date, date_display
from bazaarflow.functions.distributions import t_two_sided_pvalue_col, chi2_sf_col

__all__ = [
    "strip_ws", "is_blank", "normalize_lower", "hour_of_timestamp_text",
    "parse_decimal", "round_half_even", "percent_change", "safe_share_pct",
    "parse_iso_date", "date_display", "t_two_sided_pvalue_col", "chi2_sf_col",
]
