"""Column-expression helpers: null-aware predicates, text and date rules."""

from caseflow.functions.dates import (
    parse_mdy_dash,
    parse_mdy_slash,
    parse_ymd_first10,
    parse_year_first,
    week_start,
    whole_years,
)
from caseflow.functions.predicates import contains_any, in_set, null_safe_on
from caseflow.functions.text import is_blank, strip_upper, strip_ws
from caseflow.functions.numeric import ratio_half_even

__all__ = [
    "contains_any",
    "in_set",
    "is_blank",
    "null_safe_on",
    "parse_mdy_dash",
    "parse_mdy_slash",
    "parse_ymd_first10",
    "parse_year_first",
    "ratio_half_even",
    "strip_upper",
    "strip_ws",
    "week_start",
    "whole_years",
]
