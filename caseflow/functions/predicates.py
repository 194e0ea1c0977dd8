"""Null-aware predicates.

In the rules a membership or substring test on a missing value is simply
false, while Spark's ``isin`` and ``contains`` return null. A negated filter
on null would then drop the row, so these helpers fold null to false.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_set(col: Column, values: Iterable[str]) -> Column:
    """``col`` equals one of ``values``; null gives False."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def contains_any(col: Column, needles: Iterable[str]) -> Column:
    """``col`` contains any of ``needles`` as a case-sensitive substring; null gives False."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.coalesce(col.contains(needle), F.lit(False))
    return cond


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition on ``cols`` where null equals null.

    Spark still plans ``<=>`` as an equi-join key, so this keeps hash or
    sort-merge joins available.
    """
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
