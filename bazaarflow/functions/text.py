"""Text expressions.  Spark's ``trim`` removes only U+0020, so white space is
trimmed against the full Unicode White_Space set (tabs, U+3000 and the like)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (the set Java's (?U)\s matches):
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove white space (Unicode included) at both ends; null stays null."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def is_blank(col) -> Column:
    """True for empty or white-space-only text, false otherwise, null for null."""
    return strip_ws(col) == F.lit("")


def normalize_lower(col) -> Column:
    """Strip Unicode white space at both ends, then lower-case."""
    return F.lower(strip_ws(col))


def hour_of_timestamp_text(col) -> Column:
    """Characters 12-13 (1-based) of a ``yyyy-MM-ddTHH:mm:ss`` text, whatever they are."""
    return F.substring(_c(col), 12, 2)
