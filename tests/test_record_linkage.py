"""People found again despite errors. All names are made up for the tests."""

import random
from datetime import date, timedelta

from caseflow.operators.record_linkage import compared_pairs, probabilistic_person_match

SCHEMA = "id long, first_name string, last_name string, dob date, sex string, zip string"


def test_finds_misspelt_people_and_leaves_strangers_alone(spark):
    rng = random.Random(8)
    firsts, lasts = (["".join(rng.choices("ABDEIKLMNORSTU", k=rng.randint(4, 8))) for _ in range(n)] for n in (60, 90))

    def person(i):
        return (i, rng.choice(firsts), rng.choice(lasts), date(1940, 1, 1) + timedelta(rng.randrange(25000)), rng.choice("MF"), rng.choice(["94001", "94002", None, "94003"]))

    known = [person(i) for i in range(900)]
    errors = [
        lambda i, f, s, d, *rest: (i, f[1] + f[0] + f[2:], s[:-1], d, *rest),
        lambda i, f, s, d, *rest: (i, s, f, d, *rest),
        lambda i, f, s, d, *rest: (i, f, s, d + timedelta(10), *rest),
        lambda i, f, s, d, sex, _: (i, f, s, d, sex, "95000"),
    ]
    records = [errors[p[0] % 4](*p) for p in known[:600]] + [person(i) for i in range(5000, 5300)]
    records += [(9001, None, "A", date(2000, 1, 1), "M", None), (9002, "A", "B", None, None, None)]
    got = {r.record_id: r for r in probabilistic_person_match(spark, spark.createDataFrame(known, SCHEMA), spark.createDataFrame(records, SCHEMA)).collect()}
    right = sum(i in got and got[i].matched_id == i for i in range(600))
    assert right >= 570 and right >= 0.98 * len(got)
    assert all(0.5 <= r.match_probability <= 1 for r in got.values())


def test_two_equally_likely_people_reach_no_certainty(spark):
    twins = [(i, "ANNA", "MADEUP", date(1990, 5, 5), "F", z) for i, z in ((1, "94001"), (2, "94002"))]
    others = [(10 + i, f"N{i}A", f"S{i}B", date(1950, 1, 1) + timedelta(37 * i), "M", "94001") for i in range(200)]
    record = [(7, "ANNA", "MADEUP", date(1990, 5, 5), "F", None), *others[:100]]
    got = {r.record_id: r.match_probability for r in probabilistic_person_match(spark, spark.createDataFrame(twins + others, SCHEMA), spark.createDataFrame(record, SCHEMA)).collect()}
    assert len(got) >= 100 and got.get(7, 0.5) < 0.51


def test_pairs_are_compared_once_where_they_meet(spark):
    rows = [(i, ("ANNA", "NANA", "BERTA")[i % 3], ("MADEUP", "MADE")[i % 2], date(1990, 5, 5 + i % 2), "F", ("94001", None)[i % 5 == 0]) for i in range(60)]
    a, b = (spark.createDataFrame(rows, SCHEMA).toDF(*(f"{side}_{c}" for c in ("id", "first_name", "last_name", "dob", "sex", "zip"))) for side in "ab")
    pairs = compared_pairs(a.hint("merge"), b)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2  # one for each list, none for the pairs
    got = [(r.a_id, r.b_id) for r in pairs.collect()]

    def blocks(_, first, last, dob, sex, zip_code):
        return {(0, dob, *sorted((first, last))), (1, dob, last[:3]), (2, first, last, dob.year), (3, first, last, zip_code or object()), (4, dob, *sorted(first))}

    assert sorted(got) == [(x[0], y[0]) for x in rows for y in rows if blocks(*x) & blocks(*y)]
