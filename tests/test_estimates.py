"""Approximate, matching and estimating queries checked against exact or brute-force answers."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from caseflow.operators import labs, matching, modeling, vintages
from caseflow.plans import queries as Q
from caseflow.plans import query_sql as S
from caseflow.plans.pipeline import CaseReport
from caseflow.sources.tables import Feeds
from tests.conftest import assert_same_rows


def test_fuzzy_person_match_matches_all_pairs_sql(spark, sf_dir, duck):
    assert_same_rows(Q.fuzzy_person_match(spark, sf_dir), duck, S.FUZZY_PERSON_MATCH_SQL)


def test_deletion_variants(spark):
    row = spark.createDataFrame([("ANN",)], "s string").select(matching.deletion_variants(F.col("s")).alias("v")).first()
    assert sorted(row["v"]) == sorted(["ANN", "NN", "AN", "AN"])


def _union_find_clusters(combined_rows, registry_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key, by_pid = {}, {}
    nodes = set()
    for r in combined_rows:
        node = f"{r['source']}:{r['record_id']}"
        nodes.add(node)
        find(node)
        by_key.setdefault((r["first_name"], r["last_name"], r["dob"]), []).append(node)
    for r in registry_rows:
        node = f"registry:{r['incident_id']}"
        if node in nodes and r["person_id"] is not None:
            by_pid.setdefault(r["person_id"], []).append(node)
    for group in list(by_key.values()) + list(by_pid.values()):
        for other in group[1:]:
            union(group[0], other)
    roots = {n: find(n) for n in nodes}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {n: (roots[n], sizes[roots[n]]) for n in nodes}


def test_person_clusters_match_union_find(spark, small_dir):
    combined = Q.combine_sources(spark, small_dir).collect()
    registry = Q.clean_registry(spark, small_dir).select("incident_id", "person_id").collect()
    expected = _union_find_clusters(combined, registry)
    got = {f"{r['source']}:{r['record_id']}": (r["cluster_id"], r["cluster_size"])
           for r in Q.person_clusters(spark, small_dir).collect()}
    assert got == expected


def test_connected_components_long_chain(spark):
    n = 64
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n - 1)], "u string, v string")
    comps = matching.connected_components(spark, nodes, edges).collect()
    assert {r["component"] for r in comps} == {"n000"}


def test_nowcast_scales_up_and_backtests(spark, sf_dir):
    report = CaseReport(Feeds.from_folder(spark, sf_dir))
    delays = vintages.reporting_delays(vintages.dated_records(report.registry, report.labs, report.vendor)).cache()
    now = modeling.nowcast_recent_cases(delays, horizon=60, as_of="2020-11-30").collect()
    assert now
    assert all(r["nowcast"] >= r["observed"] for r in now)
    truth = {r["lab_collection_date"]: r["n"] for r in delays.groupBy("lab_collection_date").agg(F.sum("n").alias("n")).collect()}
    err_now = sum(abs(truth[r["lab_collection_date"]] - r["nowcast"]) for r in now)
    err_obs = sum(abs(truth[r["lab_collection_date"]] - r["observed"]) for r in now)
    assert err_now <= err_obs


def test_test_families_match_whole_words(spark):
    names = {"SARS-CoV-2 Total Ab": "antibody", "INVESTIGATIONAL PCR": "PCR", "COVID Ag": "antigen", "NAAT": "NAA", "Culture": "other"}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r[0]: r[1] for r in rows.select("name", labs.test_family_expr(F.col("name"))).collect()} == names


def test_forecast_shape(spark, sf_dir):
    rows = Q.forecast_daily_cases(spark, sf_dir).collect()
    assert len(rows) == 28
    assert all(r["positive_forecast"] >= 0 and r["all_test_forecast"] >= 0 for r in rows)
    assert [r["horizon_day"] for r in rows] == list(range(1, 29)) or sorted(r["horizon_day"] for r in rows) == list(range(1, 29))


def test_forecast_ignores_dates_after_the_extract_and_beats_a_flat_line(spark):
    """A made-up wave, seen up to its rise, its peak and its fall, with one mistyped date."""
    first = date(2020, 3, 1)
    wave = {first + timedelta(i): round(100 * math.exp(-(((i - 60) / 20) ** 2))) for i in range(120)}
    forecast_error = flat_error = 0.0
    for seen in (45, 60, 75):
        until = first + timedelta(seen - 1)
        rows = [(d, n, 2 * n) for d, n in wave.items() if d <= until] + [(date(9999, 9, 9), 1, 1)]
        cases = spark.createDataFrame(rows, "lab_collection_date date, positive_per_day long, all_test_per_day long")
        got = {r.forecast_date: r.positive_forecast for r in modeling.forecast_daily_cases(cases, date(2021, 1, 1), horizon=14).collect()}
        assert min(got) == until + timedelta(1) and len(got) == 14
        flat = sum(wave[until - timedelta(i)] for i in range(28)) / 28
        forecast_error += sum(abs(n - wave[d]) for d, n in got.items())
        flat_error += sum(abs(flat - wave[d]) for d in got)
    assert forecast_error < flat_error


def test_positivity_anomalies_are_extreme(spark, sf_dir):
    rows = Q.positivity_anomalies(spark, sf_dir).collect()
    assert rows and all(abs(r["z_score"]) >= 3 and r["total"] >= 5 for r in rows)


def test_result_text_classifier_held_out_accuracy(spark, sf_dir):
    labelled = modeling.labelled_texts(Q.clean_labs(spark, sf_dir))
    _, accuracy = modeling.fit_text_classifier(labelled)
    acc = accuracy.first()
    assert acc["held_out_texts"] > 0
    assert acc["accuracy"] >= 0.9
    preds = Q.result_text_classifier(spark, sf_dir)
    unknown = Q.clean_labs(spark, sf_dir).where("lab_status = 'Unknown'").select("resulted_org", "results").distinct()
    assert preds.count() == unknown.count()
    assert {r["predicted_status"] for r in preds.collect()} <= {"Positive", "Negative", "Invalid"}
