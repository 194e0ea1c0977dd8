"""Person-level reviews: repeated incidents and tests, conversions, overlap and timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import null_safe_on
from caseflow.operators.linking import PERSON_KEY, registry_person_keys


def persons_multiple_incidents(registry_clean: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    grouped = registry_clean.groupBy(*key).agg(
        F.count_distinct("incident_id").alias("n_incidents"),
        F.min("lab_collection_date").alias("first_collection"),
        F.max("lab_collection_date").alias("last_collection"),
    )
    return grouped.where(F.col("n_incidents") >= 2)


def repeat_vendor_testers(vendor_clean: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    positive_id = F.when(F.col("case_status") == C.POSITIVE, F.col("vendor_id"))
    grouped = vendor_clean.groupBy(*key).agg(
        F.count_distinct("vendor_id").alias("n_tests"),
        F.count_distinct(positive_id).alias("n_positive"),
        F.min("lab_collection_date").alias("first_collection"),
        F.max("lab_collection_date").alias("last_collection"),
    )
    return grouped.where(F.col("n_tests") >= 2)


def status_conversions(combined: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """People with a negative test before their first positive one.

    One aggregation suffices: the earliest negative date overall is the
    earliest one before the first positive whenever any negative precedes it.
    """
    dated = combined.where(F.col("lab_collection_date").isNotNull())
    d = F.col("lab_collection_date")
    firsts = dated.groupBy(*key).agg(
        F.min(F.when(F.col("case_status") == C.POSITIVE, d)).alias("first_positive_date"),
        F.min(F.when(F.col("case_status") == C.NEGATIVE, d)).alias("first_negative_date"),
    )
    conv = firsts.where(F.col("first_negative_date") < F.col("first_positive_date"))
    return conv.select(
        *key, "first_negative_date", "first_positive_date",
        F.datediff("first_positive_date", "first_negative_date").alias("days_between"),
    )


def vendor_registry_overlap(vendor_clean: DataFrame, registry_clean: DataFrame,
                            key: Sequence[str] = PERSON_KEY) -> DataFrame:
    keys = registry_person_keys(registry_clean, key).withColumn("__in_registry", F.lit(True))
    joined = vendor_clean.join(keys, null_safe_on(vendor_clean, keys, key), "left")
    matched = F.col("__in_registry").isNotNull()
    return joined.groupBy(vendor_clean["case_status"]).agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count_if(matched).alias("n_matched"),
        F.count_if(~matched).alias("n_unmatched"),
    )


def person_timeline(combined: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Each person's records as one ordered array.

    The array is the output itself, so a person's events necessarily end in
    one row. It is built with ``collect_list`` (merged map-side) and sorted
    with ``array_sort``; no person's rows are ever sorted by a window.
    """
    event = F.struct(
        F.col("lab_collection_date").isNull().alias("k0"),
        F.col("lab_collection_date").alias("k1"),
        F.col("source").isNull().alias("k2"), F.col("source").alias("k3"),
        F.col("record_id").isNull().alias("k4"), F.col("record_id").alias("k5"),
        F.col("case_status").isNull().alias("k6"), F.col("case_status").alias("k7"),
    )
    grouped = combined.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_list(event)).alias("events"),
    )
    shaped = F.transform("events", lambda e: F.struct(
        e["k1"].alias("lab_collection_date"), e["k7"].alias("case_status"),
        e["k3"].alias("source"), e["k5"].alias("record_id"),
    ))
    return grouped.select(*key, "n_records", shaped.alias("events"))


def negative_turnaround_records(reportable: DataFrame) -> DataFrame:
    tt = F.datediff("lab_result_date", "lab_collection_date")
    neg = reportable.where(F.col("lab_result_date").isNotNull() & (tt < 0))
    return neg.select("first_name", "last_name", "dob", "source", "record_id",
                      "lab_collection_date", "lab_result_date", tt.alias("tt_days"))
