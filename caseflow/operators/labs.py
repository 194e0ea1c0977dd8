"""Lab-side reports: reports per incident, orphans, volume, and reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import parse_mdy_dash, parse_mdy_slash, ratio_half_even, strip_upper
from caseflow.operators.cleaning import lab_status_expr

# Whole words of the upper-cased test name that place a lab report in a test family,
# checked in this order; antibody names come first because some also mention the method.
TEST_FAMILIES = (
    ("antibody", r"\b(IGG|IGM|IGA|AB|ABS|ANTIBODY|ANTIBODIES)\b"),
    ("antigen", r"\b(AG|ANTIGEN|ANTIGENS)\b"),
    ("PCR", r"\b(PCR|RTPCR|QPCR)\b"),
    ("NAA", r"\b(NAA|NAAT)\b"),
)


def labs_per_incident(registry_clean: DataFrame, labs_clean: DataFrame) -> DataFrame:
    """Clean lab reports per registry incident, by lab status (0 when none).

    Labs are counted per incident first (combined map-side, so an incident
    with very many reports is reduced before the shuffle) and then joined to
    the distinct incident ids, one row each.
    """
    ids = registry_clean.select("incident_id").distinct()
    s = F.col("lab_status")
    counts = labs_clean.where(F.col("incident_id").isNotNull()).groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("n_labs"),
        F.count_if(s == C.POSITIVE).alias("n_positive"),
        F.count_if(s == C.NEGATIVE).alias("n_negative"),
        F.count_if(s == C.INVALID_OR_PENDING).alias("n_invalid_pending"),
        F.count_if(s == C.UNKNOWN).alias("n_unknown"),
    )
    out = ids.join(counts, "incident_id", "left")
    cols = ["n_labs", "n_positive", "n_negative", "n_invalid_pending", "n_unknown"]
    return out.select("incident_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def orphan_lab_reports(incidents: DataFrame, labs_clean: DataFrame) -> DataFrame:
    """Clean lab reports filed under ids the registry extract does not hold (any disease)."""
    ids = incidents.select(F.col("IncidentID").alias("incident_id")).distinct()
    orphans = labs_clean.join(ids, "incident_id", "left_anti")
    return orphans.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(F.col("lab_status") == C.POSITIVE).alias("n_positive"),
        F.max("elr_result_date").alias("last_result_date"),
    )


def incidents_without_labs(registry_clean: DataFrame, labs_clean: DataFrame) -> DataFrame:
    per_id = registry_clean.groupBy("incident_id").agg(F.count(F.lit(1)).alias("n_registry_rows"))
    lab_ids = labs_clean.select("incident_id").where(F.col("incident_id").isNotNull()).distinct()
    return per_id.join(lab_ids, "incident_id", "left_anti")


def facility_daily_volume(labs_clean: DataFrame) -> DataFrame:
    s = F.col("lab_status")
    return labs_clean.groupBy("performing_lab", "elr_result_date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(s == C.POSITIVE).alias("n_positive"),
        F.count_if(s == C.NEGATIVE).alias("n_negative"),
    )


def late_lab_reports(labs_clean: DataFrame) -> DataFrame:
    """Days from lab result to the report's creation, as a distribution."""
    created = parse_mdy_slash(F.col("elr_dt_create"))
    lag = F.datediff(created, F.col("elr_result_date"))
    usable = labs_clean.where(F.col("elr_result_date").isNotNull() & created.isNotNull())
    return usable.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n"))


def reporting_delay_triangle(registry_clean: DataFrame) -> DataFrame:
    """Distinct incidents per (collection date, days until created), with the running count.

    ``cum_n`` counts incidents by the first cell they reach: each incident's
    smallest delay for a date is counted once and summed up the delays in a
    window partitioned by collection date (one row per delay value).
    """
    created = parse_mdy_slash(F.col("dt_create"))
    rows = registry_clean.where(F.col("lab_collection_date").isNotNull() & created.isNotNull()).select(
        "lab_collection_date", "incident_id",
        F.datediff(created, F.col("lab_collection_date")).alias("delay_days"),
    ).distinct()
    cells = rows.groupBy("lab_collection_date", "delay_days").agg(F.count(F.lit(1)).alias("n"))
    firsts = rows.groupBy("lab_collection_date", "incident_id").agg(F.min("delay_days").alias("delay_days"))
    first_counts = firsts.groupBy("lab_collection_date", "delay_days").agg(F.count(F.lit(1)).alias("k"))
    joined = cells.join(first_counts, ["lab_collection_date", "delay_days"], "left")
    w = Window.partitionBy("lab_collection_date").orderBy("delay_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        "lab_collection_date", "delay_days", "n",
        F.sum(F.coalesce(F.col("k"), F.lit(0))).over(w).cast("bigint").alias("cum_n"),
    )


def test_family_expr(test):
    """Family of a raw test name: antibody, antigen, PCR, NAA, other, or unknown when null."""
    name = F.upper(test)
    fam = F.when(test.isNull(), "unknown")
    for family, words in TEST_FAMILIES:
        fam = fam.when(name.rlike(words), family)
    return fam.otherwise("other")


def lab_volume_by_test_type(labs_raw: DataFrame) -> DataFrame:
    """Lab reports per result date and test family, antibody tests included, with positivity.

    ``pct_pos`` is positives over conclusive (positive or negative) reports,
    rounded to two decimals with halves to even; null when none is conclusive.
    """
    org = strip_upper(F.col("ResultedOrganism"))
    res = strip_upper(F.col("Results"))
    status = lab_status_expr(org, res)
    rows = labs_raw.select(parse_mdy_dash(F.col("ResultDate")).alias("elr_result_date"),
                           test_family_expr(F.col("ResultedTest")).alias("test_family"),
                           status.alias("lab_status"))
    counts = rows.groupBy("elr_result_date", "test_family").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(F.col("lab_status") == C.POSITIVE).alias("n_positive"),
        F.count_if(F.col("lab_status") == C.NEGATIVE).alias("n_negative"),
    )
    return counts.withColumn(
        "pct_pos", ratio_half_even(F.col("n_positive"), F.col("n_positive") + F.col("n_negative")))
