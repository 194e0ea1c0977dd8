"""Leads for case investigation: repeat infections with their tests, and facilities with many recent positives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.config import DEFAULT, RuleConfig
from caseflow.functions import is_blank, null_safe_on, strip_upper
from caseflow.operators.linking import PERSON_KEY


def infection_episodes(records: DataFrame, gap_days: int = 90, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Each person's positive results split into infections, numbered from 1.

    A positive date starts a new episode if it lies at least ``gap_days`` after
    the person's positive date just before it, so one episode may last longer
    than that. Distinct dates are taken first, which leaves a person at most one
    row per day however often they were tested.
    """
    positive = (F.col("case_status") == C.POSITIVE) & F.col("lab_collection_date").isNotNull()
    dates = records.where(positive).select(*key, "lab_collection_date").distinct()
    in_order = Window.partitionBy(*key).orderBy("lab_collection_date")
    gap = F.datediff("lab_collection_date", F.lag("lab_collection_date").over(in_order))
    starts = dates.withColumn("starts", F.coalesce(gap >= gap_days, F.lit(True)).cast("int"))
    numbered = starts.withColumn("episode", F.sum("starts").over(in_order).cast("int"))
    return numbered.groupBy(*key, "episode").agg(
        F.min("lab_collection_date").alias("first_date"),
        F.max("lab_collection_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
    )


def facility_clusters(linked_status: DataFrame, window_days: int = 14, min_people: int = 3,
                      cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Ordering facilities where at least ``min_people`` people tested positive within ``window_days`` days.

    A person counts once per facility, on their first positive date there.
    ``peak_people`` is the largest number of people in any span of that many
    calendar days and ``peak_end`` the last day of the earliest such span. The
    window runs over one row per facility and day.
    """
    facility = strip_upper(F.col("ordering_facility"))
    positive = linked_status.where(
        (F.col("case_status") == C.POSITIVE) & F.col("first_name").isNotNull()
        & F.col("lab_collection_date").isNotNull() & facility.isNotNull() & ~is_blank(facility))
    people = positive.groupBy(
        facility.alias("ordering_facility"), "first_name", "last_name",
        F.coalesce("dob", F.lit(cfg.default_dob).cast("date")).alias("dob"),
    ).agg(F.min("lab_collection_date").alias("day"))
    daily = people.groupBy("ordering_facility", "day").agg(F.count(F.lit(1)).alias("n"))
    span = Window.partitionBy("ordering_facility").orderBy(F.unix_date("day")).rangeBetween(1 - window_days, 0)
    spans = daily.withColumn("people", F.sum("n").over(span))
    peak = F.max(F.struct("people", (-F.unix_date("day")).alias("earlier")))
    found = spans.groupBy("ordering_facility").agg(peak.alias("peak"), F.sum("n").alias("total_people"))
    return found.where(F.col("peak.people") >= min_people).select(
        "ordering_facility", F.col("peak.people").alias("peak_people"),
        F.date_from_unix_date(-F.col("peak.earlier")).alias("peak_end"), "total_people")


def person_tests(registry_clean: DataFrame, labs_clean: DataFrame, vendor_clean: DataFrame,
                 key: Sequence[str] = PERSON_KEY, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """The distinct dated test results of every person: lab reports by their incident's people, and vendor tests.

    Both sides of the join are made distinct first, which leaves an incident at
    most a row per day and result however many reports it has.
    """
    reports = labs_clean.where(F.col("elr_lab_collect").isNotNull() & F.col("incident_id").isNotNull()).select(
        "incident_id", F.col("elr_lab_collect").alias("test_date"), F.col("lab_status").alias("result")).distinct()
    people = registry_clean.where(F.col("incident_id").isNotNull()).select("incident_id", *key).distinct()
    from_labs = reports.join(people, "incident_id").select(*key, "test_date", "result")
    from_vendor = vendor_clean.where(F.col("lab_collection_date").isNotNull()).select(
        *key, F.col("lab_collection_date").alias("test_date"), F.col("case_status").alias("result"))
    tests = from_labs.unionByName(from_vendor).where(F.col("first_name").isNotNull())
    return tests.withColumn("dob", F.coalesce("dob", F.lit(cfg.default_dob).cast("date"))).distinct()


def tests_by_infection(episodes: DataFrame, tests: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Each test of an infected person with the infection nearest in time, and its days since that began.

    A test within an infection's dates is 0 days from it; of two equally near
    infections the earlier one is taken. A person's infections, which are months
    apart and so few, travel as one array: a person with very many tests is an
    ordinary skewed join key, which adaptive execution splits.
    """
    infections = episodes.groupBy(*key).agg(F.collect_list(F.struct("episode", "first_date", "last_date")).alias("infections"))
    joined = tests.join(infections, null_safe_on(tests, infections, key)).select(
        *[tests[c] for c in (*key, "test_date", "result")], "infections")
    nearest = F.array_min(F.transform("infections", lambda e: F.struct(
        F.greatest(F.datediff(e["first_date"], F.col("test_date")), F.datediff(F.col("test_date"), e["last_date"]), F.lit(0)).alias("distance"),
        e["episode"].alias("episode"), e["first_date"].alias("first_date"))))
    return joined.withColumn("nearest", nearest).select(
        *key, "test_date", "result", "nearest.episode", F.datediff("test_date", "nearest.first_date").alias("days_from_start"))
