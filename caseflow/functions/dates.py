"""Date rules for the raw text dates of the three feeds.

Each rule reads a date at the start of the text and ignores what follows, so
``4/2/2020 08:15`` is 2 April 2020. Impossible dates, two-digit years, year
0000, other layouts and null give null. The leading date is cut out with a
regular expression and parsed with ``try_to_date`` in Spark's strict
resolver, which rejects 30 February and accepts unpadded month and day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit year at the start of the text (year 0000 excluded).
_MDY_SLASH = r"^(\d{1,2}/\d{1,2}/(?!0000)\d{4})"
# month-day-four-digit year at the start of the text.
_MDY_DASH = r"^(\d{1,2}-\d{1,2}-(?!0000)\d{4})"
# four-digit year first, with dashes or with slashes.
_YMD_DASH = r"^((?!0000)\d{4}-\d{1,2}-\d{1,2})"
_YMD_SLASH = r"^((?!0000)\d{4}/\d{1,2}/\d{1,2})"


def _parse_prefix(col: Column, pattern: str, fmt: str) -> Column:
    return F.try_to_date(F.regexp_extract(col, pattern, 1), fmt)


def parse_mdy_slash(col: Column) -> Column:
    """Registry rule: ``M/d/yyyy`` at the start of the text."""
    return _parse_prefix(col, _MDY_SLASH, "M/d/yyyy")


def parse_mdy_dash(col: Column) -> Column:
    """Lab rule: ``M-d-yyyy`` at the start of the text."""
    return _parse_prefix(col, _MDY_DASH, "M-d-yyyy")


def parse_year_first(col: Column) -> Column:
    """Vendor birth-date rule: ``yyyy-M-d`` or ``yyyy/M/d`` at the start of the text."""
    return F.coalesce(
        _parse_prefix(col, _YMD_DASH, "yyyy-M-d"),
        _parse_prefix(col, _YMD_SLASH, "yyyy/M/d"),
    )


def parse_ymd_first10(col: Column) -> Column:
    """Vendor time rule: the first ten characters read as ``yyyy-M-d``.

    The date is taken as written, so ``2020-04-03T23:30:00Z`` is 3 April with
    no time-zone shift.
    """
    first10 = F.substring(col, 1, 10)
    parsed = F.try_to_date(first10, "yyyy-M-d")
    return F.when(F.year(parsed) > 0, parsed)


def week_start(col: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col, F.weekday(col))


def whole_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``.

    A birthday on ``on`` counts as reached; a 29 February birthday is reached
    on 1 March in other years.
    """
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
