"""Text normalisation that matches the reporting rules.

Spark's ``trim`` removes only the space character; the rules strip every
Unicode white-space character (tabs, line breaks, no-break spaces), so the
strip is a regular expression with Java's Unicode character classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode white space.
_EDGE_WS = r"(?U)^\s+|\s+$"
# Text made only of Unicode white space (or empty).
_ALL_WS = r"(?U)^\s*$"


def strip_ws(col: Column) -> Column:
    """Remove all leading and trailing white space; null stays null."""
    return F.regexp_replace(col, _EDGE_WS, "")


def strip_upper(col: Column) -> Column:
    """Upper-case by Unicode rules, then strip surrounding white space."""
    return strip_ws(F.upper(col))


def is_blank(col: Column) -> Column:
    """True for empty or white-space-only text, False otherwise (null gives False)."""
    return F.coalesce(col.rlike(_ALL_WS), F.lit(False))
