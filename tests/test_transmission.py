"""Estimates of spread against plain Python versions and made-up epidemics with known answers."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.functions.gamma import gamma_quantile
from caseflow.operators import transmission as T

FIRST = date(2020, 3, 1)


def daily_of(spark, counts):
    rows = [(FIRST + timedelta(i), int(n)) for i, n in enumerate(counts) if n] + [(date(9999, 9, 9), 4)]  # and one mistyped date
    return spark.createDataFrame(rows, "lab_collection_date date, positive_per_day long")


def until(day):
    return F.lit(FIRST + timedelta(day)).cast("date")


def test_gamma_quantiles():
    assert gamma_quantile(np.array([1.0]), 0.975)[0] == pytest.approx(-math.log(0.025))
    for shape in (13, 400):
        x = gamma_quantile(np.array([float(shape)]), 0.025)[0]  # for whole shapes a Poisson sum
        below = 1 - sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape))
        assert below == pytest.approx(0.025, abs=1e-9)


def test_reproduction_number_recovers_a_known_value(spark):
    w, cases = T.SERIAL_INTERVAL, [200.0] * 20
    for _ in range(60):
        cases.append(1.3 * sum(w[s] * cases[-1 - s] for s in range(20)))
    counts = [round(c) for c in cases]
    counts[40:43] = [0, 0, 0]
    got = {r.day: r for r in T.reproduction_number(daily_of(spark, counts), until(75)).collect()}
    assert max(got) == FIRST + timedelta(75)
    assert all(r.r_low < 1.3 < r.r_high for d, r in got.items() if d >= FIRST + timedelta(70))
    known = dict(enumerate(counts))
    for t in range(76):
        total = sum(known.get(t - k, 0) for k in range(7))
        pressure = sum(w[s - 1] * known.get(t - k - s, 0) for k in range(7) for s in range(1, 21))
        row = got.get(FIRST + timedelta(t))
        assert (row is not None) == (total >= 12 and pressure > 0)
        if row:
            assert row.cases == total and row.r_mean == pytest.approx((1 + total) / (0.2 + pressure))


def test_infection_dates_equal_a_plain_version_and_find_the_peak(spark):
    q, last = T.INFECTION_TO_TEST, 100
    infected = [1000 * math.exp(-(((i - 40) / 9) ** 2)) for i in range(last + 1)]
    tested = [round(sum(q[k - 1] * infected[t - k] for k in range(1, 31) if t >= k)) for t in range(last + 1)]
    got = {r.infection_date: r.infected for r in T.infection_date_estimate(daily_of(spark, tested), until(last)).collect()}
    first = next(t for t, n in enumerate(tested) if n)
    days = range(first - 30, last)
    reach = {u: [k for k in range(1, 31) if first <= u + k <= last] for u in days}
    seen = {u: sum(q[k - 1] for k in reach[u]) for u in days}
    x = dict.fromkeys(days, 1.0)
    for _ in range(20):
        e = {t: sum(q[k - 1] * x.get(t - k, 0) for k in range(1, 31)) for t in range(first, last + 1)}
        x = {u: x[u] * sum(q[k - 1] * tested[u + k] / e[u + k] for k in reach[u] if tested[u + k]) / seen[u] for u in days}
    assert got.keys() == {FIRST + timedelta(u) for u in days}
    assert all(got[FIRST + timedelta(u)] == pytest.approx(x[u] * seen[u], abs=1e-6) for u in days)
    assert sum(got.values()) == pytest.approx(sum(tested))
    assert abs((max(got, key=got.get) - FIRST).days - 40) <= 2


def test_no_positive_people(spark):
    none = daily_of(spark, [0, 0])
    assert T.reproduction_number(none, until(5)).collect() == T.infection_date_estimate(none, until(5)).collect() == []
