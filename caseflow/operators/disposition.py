"""Where each incoming record left the daily report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import null_safe_on
from caseflow.operators.linking import PERSON_KEY, SOURCE_REGISTRY, SOURCE_VENDOR
from caseflow.operators.resolution import one_record_per_person

SHARED_OUTCOMES = ("no_first_name", "other_status", "not_chosen", "no_collection_date", "counted")
OUTCOMES = {
    SOURCE_REGISTRY: ("other_disease", "status_excluded", *SHARED_OUTCOMES),
    SOURCE_VENDOR: ("not_resident", "in_registry", *SHARED_OUTCOMES),
}
"""Outcome of a record that passed so many steps, in the order of the steps."""


def _reached(rows: DataFrame, source: str, record_id: str, steps: int) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), F.col(record_id).cast("string").alias("record_id"),
                       F.lit(steps).alias("steps"))


def _steps_of_people(combined: DataFrame) -> DataFrame:
    """Steps passed by the combined records: 3, and one each for final status, choice and date."""
    chosen = one_record_per_person(combined).select(
        *PERSON_KEY, "final_stat", F.col("source").alias("chosen_source"),
        F.col("record_id").alias("chosen_id"), F.col("lab_collection_date").isNotNull().alias("dated"))
    rows = combined.select(*PERSON_KEY, "source", "record_id", "case_status").distinct()
    joined = rows.join(chosen, null_safe_on(rows, chosen, PERSON_KEY), "left")
    final: Column = F.col("case_status") == F.col("final_stat")
    picked = final & (F.col("source") == F.col("chosen_source")) & F.col("record_id").eqNullSafe(F.col("chosen_id"))
    steps = F.when(picked & F.col("dated"), 6).when(picked, 5).when(final, 4).otherwise(3)
    return joined.select("source", "record_id", steps.alias("steps"))


def record_disposition(incidents: DataFrame, registry_clean: DataFrame, linked: DataFrame, vendor: DataFrame,
                       vendor_clean: DataFrame, vendor_only: DataFrame, combined: DataFrame) -> DataFrame:
    """One row per registry incident and vendor test: counted, or the step at which it dropped out.

    A record whose rows fare differently has the outcome of the row that came furthest.
    """
    steps = [
        _reached(incidents, SOURCE_REGISTRY, "IncidentID", 0),
        _reached(registry_clean, SOURCE_REGISTRY, "incident_id", 1),
        _reached(linked, SOURCE_REGISTRY, "incident_id", 2),
        _reached(vendor, SOURCE_VENDOR, "participant_id", 0),
        _reached(vendor_clean, SOURCE_VENDOR, "vendor_id", 1),
        _reached(vendor_only, SOURCE_VENDOR, "vendor_id", 2),
        _steps_of_people(combined),
    ]
    rows = steps[0]
    for more in steps[1:]:
        rows = rows.unionByName(more)
    furthest = rows.groupBy("source", "record_id").agg(F.max("steps").alias("steps"))
    names = {source: F.element_at(F.array(*map(F.lit, outcomes)), F.col("steps") + 1)
             for source, outcomes in OUTCOMES.items()}
    outcome = F.when(F.col("source") == SOURCE_REGISTRY, names[SOURCE_REGISTRY]).otherwise(names[SOURCE_VENDOR])
    return furthest.select("source", "record_id", outcome.alias("outcome"))
