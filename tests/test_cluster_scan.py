"""The outbreak scan against all areas and periods tried one by one. All cases are made up for the tests."""

import math
import random
from datetime import date, timedelta

import pytest

from caseflow.operators.cluster_scan import zip_outbreak_scan

START = (date(2020, 3, 1) - date(1970, 1, 1)).days


def scores(cases):
    """The best (score, -start, -end) of each area, over every run of up to 28 calendar days."""
    total, best = sum(cases.values()), {}
    days = [d for _, d in cases]
    for area in {z[:k] for z, _ in cases for k in range(1, 6)}:
        own = {d: sum(n for (z, e), n in cases.items() if e == d and z.startswith(area)) for d in set(days)}
        for a in range(min(days) - 27, max(days) + 1):
            for b in range(a, a + 28):
                c = sum(own.get(d, 0) for d in range(a, b + 1))
                e = sum(own.values()) * sum(n for (_, d), n in cases.items() if a <= d <= b) / total
                if c > e:
                    rest = (total - c) * math.log((total - c) / (total - e)) if c < total else 0
                    score = round(c * math.log(c / e) + rest, 9)
                    if score > 0:
                        best[area] = max(best.get(area, (0,)), (score, -a, -b, c))
    return best


def scan(spark, cases, repeats):
    rows = [(z, d, n) for (z, d), n in cases.items()]
    return {r.zip_prefix: r for r in zip_outbreak_scan(spark.createDataFrame(rows, "zip5 string, day int, n long"), repeats).collect()}


def test_best_periods_equal_brute_force(spark):
    rng = random.Random(2)
    cases = {}
    for _ in range(40):
        key = rng.choice(["94001", "94002", "94110", "95001"]), START + rng.choice([0, 1, 2, 5, 20, 21, 40, 41])
        cases[key] = cases.get(key, 0) + 1
    want, got = scores(cases), scan(spark, cases, 20)
    day = timedelta(1)
    assert got.keys() == want.keys()
    for area, (score, a, b, c) in want.items():
        row = got[area]
        assert (row.start_date, row.end_date, row.cases) == (date(1970, 1, 1) - a * day, date(1970, 1, 1) - b * day, c)
        assert row.score == pytest.approx(score, abs=1e-8)


def test_finds_a_planted_cluster_and_calls_chance_chance(spark):
    rng = random.Random(9)
    cases = {(f"94{z:03d}", START + d): rng.randint(0, 3) for z in range(12) for d in range(60)}
    calm = scan(spark, cases, 200)
    assert min(r.p_value for r in calm.values()) > 0.02
    for d in range(20, 25):
        cases["94007", START + d] += 9
    row = scan(spark, cases, 200)["94007"]
    assert row.p_value < 0.01 and row.start_date == date(2020, 3, 21) and row.end_date == date(2020, 3, 25)


def test_no_cases(spark):
    assert zip_outbreak_scan(spark.createDataFrame([], "zip5 string, day int, n long"), 5).collect() == []
