"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col) -> Column:
    """A date when the text is exactly ``yyyy-MM-dd`` naming a real day, else null."""
    c = _c(col)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def date_display(col, missing: str = "Unknown") -> Column:
    """``yyyy-MM-dd`` text, or ``missing`` when the date is null."""
    return F.coalesce(F.date_format(_c(col), "yyyy-MM-dd"), F.lit(missing))
