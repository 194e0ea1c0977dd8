"""Truth tables for the text, date and status rules, nulls and odd spellings included."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import (
    parse_mdy_dash,
    parse_mdy_slash,
    parse_year_first,
    parse_ymd_first10,
    ratio_half_even,
    strip_upper,
    week_start,
    whole_years,
)
from caseflow.operators.cleaning import lab_status_expr, recode_vendor_status, serology_reason
from caseflow.operators.linking import case_status_expr


def _one(spark, expr, values, schema="a string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("raw,expected", [
    ("4/2/2020", date(2020, 4, 2)), ("04/02/2020 08:15", date(2020, 4, 2)), ("2/30/2020", None),
    ("1/1/0000", None), ("4/2/20", None), ("2020-04-02", None), (None, None), ("", None),
    ("2/29/2020", date(2020, 2, 29)), ("2/29/2021", None), (" 4/2/2020", None),
])
def test_parse_mdy_slash(spark, raw, expected):
    assert _one(spark, parse_mdy_slash(F.col("a")), [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("04-01-2020", date(2020, 4, 1)), ("4-1-2020", date(2020, 4, 1)), ("04-01-2020T00", date(2020, 4, 1)),
    ("2020-04-01", None), ("13-01-2020", None), (None, None),
])
def test_parse_mdy_dash(spark, raw, expected):
    assert _one(spark, parse_mdy_dash(F.col("a")), [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("1990-05-06", date(1990, 5, 6)), ("1990/5/6", date(1990, 5, 6)), ("05/06/1990", None),
    ("1990-02-30", None), ("", None), (None, None), ("1990-05-06T00:00:00", date(1990, 5, 6)),
])
def test_parse_year_first(spark, raw, expected):
    assert _one(spark, parse_year_first(F.col("a")), [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("2020-04-03 09:00:00", date(2020, 4, 3)), ("2020-04-03T23:30:00.000Z", date(2020, 4, 3)),
    ("2020-4-3 09:00", None), (None, None), ("garbage", None),
])
def test_parse_ymd_first10(spark, raw, expected):
    assert _one(spark, parse_ymd_first10(F.col("a")), [raw]) == [expected]


def test_strip_upper_unicode_white_space(spark):
    # Tabs, no-break spaces and line breaks around made-up result text.
    vals = ["\t not detected ", "\n", "pos ", None, "straße"]
    assert _one(spark, strip_upper(F.col("a")), vals) == ["NOT DETECTED", "", "POS", None, "STRASSE"]


@pytest.mark.parametrize("org,res,expected", [
    ("POSITIVE", None, C.POSITIVE), ("NOT POSITIVE", None, C.POSITIVE), ("DETECTED", None, C.POSITIVE),
    ("NOT DETECTED", None, C.NEGATIVE), ("NEG", "POSITIVE", C.NEGATIVE), ("NONE DETECTED", None, C.NEGATIVE),
    (None, "POS-SEE REPORT", C.POSITIVE), (None, "DETECTED", C.POSITIVE), (None, "NEGATIVE", C.NEGATIVE),
    (None, "RNA NOT DETECTED", C.NEGATIVE), ("PENDING", None, C.INVALID_OR_PENDING),
    ("INCONCLUSIVE", "POSITIVE", C.INVALID_OR_PENDING), ("SARS-COV-2 DETECTED", "POSITIVE", C.UNKNOWN),
    ("", "POSITIVE", C.UNKNOWN), (None, None, C.UNKNOWN), (None, "PENDING", C.UNKNOWN),
])
def test_lab_status_rule(spark, org, res, expected):
    df = spark.createDataFrame([(org, res)], "org string, res string")
    assert df.select(lab_status_expr(F.col("org"), F.col("res"))).first()[0] == expected


@pytest.mark.parametrize("disease,test,reason", [
    (C.SEROLOGY_DISEASE, "PCR", "disease"), ("x", "Ab IgG", "test"), ("x", "Ab IGG", "test"),
    ("x", "Ab IgM", "test"), ("x", "Ab IGM", None), ("x", "IgA", None), (None, None, None),
    (None, "SARS-CoV-2 IgG", "test"), (C.SEROLOGY_DISEASE + " ", "PCR", None),
])
def test_serology_rule(spark, disease, test, reason):
    df = spark.createDataFrame([(disease, test)], "Disease string, ResultedTest string")
    assert df.select(serology_reason()).first()[0] == reason


@pytest.mark.parametrize("raw,expected", [
    ("POSITIVE", C.POSITIVE), ("NEGATIVE", C.NEGATIVE), ("positive", C.INVALID), ("", C.INVALID),
    (None, C.INVALID), ("INCONCLUSIVE", C.INVALID), ("POSITIVE ", C.INVALID),
])
def test_vendor_recode(spark, raw, expected):
    assert _one(spark, recode_vendor_status(F.col("a")), [raw]) == [expected]


@pytest.mark.parametrize("r_status,lab,disease,expected", [
    ("Confirmed", C.NEGATIVE, "x", C.POSITIVE),
    ("Not A Case", C.POSITIVE, "x", C.NEGATIVE),
    ("Not a Case", None, C.NON_POSITIVE_DISEASE, None),
    ("Not a Case", C.POSITIVE, "x", C.POSITIVE),
    ("Suspect", None, C.NON_POSITIVE_DISEASE, C.NEGATIVE),
    ("Suspect", C.UNKNOWN, "x", C.UNKNOWN),
    ("Suspect", C.INVALID_OR_PENDING, None, C.INVALID_OR_PENDING),
    ("Suspect", C.POSITIVE, C.NON_POSITIVE_DISEASE, C.POSITIVE),
    ("Confirmed ", None, "x", C.UNKNOWN),
    ("Probable", C.NEGATIVE, "x", C.NEGATIVE),
])
def test_case_status_rule(spark, r_status, lab, disease, expected):
    df = spark.createDataFrame([(r_status, lab, disease)], "r_status string, lab_status string, disease string")
    assert df.select(case_status_expr()).first()[0] == expected


@pytest.mark.parametrize("p,n,expected", [(1, 8, 0.12), (1, 40, 0.02), (3, 8, 0.38), (2, 3, 0.67), (0, 0, None),
                                           (5, 5, 1.0), (1, 200, 0.0)])
def test_ratio_half_even(spark, p, n, expected):
    df = spark.createDataFrame([(p, n)], "p bigint, n bigint")
    assert df.select(ratio_half_even(F.col("p"), F.col("n"))).first()[0] == expected


def test_whole_years_and_week_start(spark):
    df = spark.createDataFrame([(date(2000, 2, 29), date(2021, 2, 28)), (date(2000, 2, 29), date(2021, 3, 1)),
                                (date(1990, 5, 6), date(2020, 5, 6))], "b date, o date")
    assert [r[0] for r in df.select(whole_years(F.col("b"), F.col("o"))).collect()] == [20, 21, 30]
    wk = spark.createDataFrame([(date(2020, 4, 5),), (date(2020, 4, 6),)], "d date").select(week_start(F.col("d")))
    assert [r[0] for r in wk.collect()] == [date(2020, 3, 30), date(2020, 4, 6)]
