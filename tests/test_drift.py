"""Drift of re-extracts against a plain version. All rows are made up for the tests."""

import random
from collections import Counter
from datetime import datetime

import pytest

from caseflow.operators.drift import extract_drift


def test_equals_a_plain_version_and_flags_the_planted_shift(spark):
    rng = random.Random(1)
    rows = []
    for month in (1, 2, 4):
        for i in range(400):
            city = rng.choice(["A", "B", "B", None] if month < 4 else ["A", "A", "A", "B"])
            rows.append((1000 * month + i, rng.choice("MF"), city, rng.choice(["1/2/1980", "1980-01-02", None]), datetime(2021, month, 3 + i % 5)))
    df = spark.createDataFrame(rows + rows[:50], "IncidentID long, Sex string, City string, DOB string, extracted_at timestamp_ntz")
    got = {(r.month.month, r.column_name): r for r in extract_drift(df).collect()}
    assert got.keys() == {(m, c) for m in (2, 4) for c in ("IncidentID", "Sex", "City", "DOB")}
    for (month, column), row in got.items():
        at = {"IncidentID": 0, "Sex": 1, "City": 2, "DOB": 3}[column]
        parts = [Counter(r[at] for r in rows if r[4].month == m) for m in ({2: 1, 4: 2}[month], month)]
        want, pooled = 0.0, [0, 0]
        cells = [tuple(p[v] for p in parts) for v in parts[0] | parts[1]]
        for cell in cells:
            if sum(cell) / 2 < 5:
                pooled = [a + b for a, b in zip(pooled, cell, strict=True)]
        cells = [c for c in cells if sum(c) / 2 >= 5] + ([tuple(pooled)] if sum(pooled) / 2 >= 5 else [])
        if len(cells) > 1:
            want = sum((o - sum(c) / 2) ** 2 / (sum(c) / 2) for c in cells for o in c)
        assert row.statistic == pytest.approx(want)
        assert row.drifted == ((month, column) == (4, "City"))
        assert row.p_value <= row.p_adjusted <= 1


def test_one_month_has_nothing_to_compare(spark):
    df = spark.createDataFrame([(1, datetime(2021, 1, 1))], "IncidentID long, extracted_at timestamp_ntz")
    assert extract_drift(df).collect() == []
