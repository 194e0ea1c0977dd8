"""Data-quality audits of the pipeline, returned as DataFrames for an analyst to read.

None of them stops a run. Counts over repeated groups are grouped
aggregations (combined map-side) rather than windows, so a person key with
very many rows never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import resolution
from caseflow.operators.linking import PERSON_KEY


def audit_domains(registry_clean: DataFrame, vendor_only_rows: DataFrame | None) -> DataFrame:
    """Distinct diseases and jurisdictions of the registry and statuses of vendor-only tests."""
    parts = [
        registry_clean.select(F.lit("disease").alias("column_name"), F.col("disease").alias("value")),
        registry_clean.select(F.lit("lhj").alias("column_name"), F.col("lhj").alias("value")),
    ]
    if vendor_only_rows is not None:
        parts.append(vendor_only_rows.select(F.lit("vendor_case_status").alias("column_name"),
                                             F.col("case_status").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def group_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct tuple of ``cols`` (null is a value), as ``n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def audit_lab_recode(labs_clean: DataFrame) -> DataFrame:
    return group_count(labs_clean, ["lab_status", "resulted_org", "results"])


def audit_status_rules(linked_status: DataFrame) -> DataFrame:
    return group_count(linked_status, ["r_status", "lab_status", "case_status"])


def people_by_status(df: DataFrame, stage: str, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Distinct person keys per case status (null-equal tuples), labelled with ``stage``."""
    distinct = df.select(*key, "case_status").distinct()
    return distinct.groupBy("case_status").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(stage).alias("stage"), "case_status", "n"
    )


def audit_people_by_status(linked_status: DataFrame, combined: DataFrame) -> DataFrame:
    return people_by_status(linked_status, "linked").unionByName(people_by_status(combined, "combined"))


def audit_status_funnel(combined: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """People per final status at each resolution stage, all from one aggregation by person."""
    people = resolution.person_status(combined, key, F.min(resolution.choice_struct()).alias("chosen"))
    dated = F.when(F.col("chosen.lab_collection_date").isNotNull(), F.col("chosen.final_stat"))
    stages = {"person_status": F.col("final_stat"), "one_record": F.col("chosen.final_stat"), "reportable": dated}
    reached = F.explode(F.array(*[F.struct(F.lit(name).alias("stage"), stat.alias("final_stat")) for name, stat in stages.items()]))
    each = people.select(reached.alias("reached")).select("reached.*").where(F.col("final_stat").isNotNull())
    return each.groupBy("stage", "final_stat").agg(F.count(F.lit(1)).alias("n"))


def audit_missing_dates(persons: DataFrame) -> DataFrame:
    """People whose chosen record has no collection date, per final status."""
    return group_count(persons.where(F.col("lab_collection_date").isNull()), ["final_stat"]).select(
        "final_stat", "n"
    )


def rows_in_repeated_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-row table: the number of rows in groups of ``cols`` holding more than one row."""
    sizes = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("size"))
    return sizes.where(F.col("size") > 1).agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n")
    )


def audit_duplicates(reportable: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    person = rows_in_repeated_groups(reportable, key).select(F.lit("person").alias("check_name"), "n")
    with_status = rows_in_repeated_groups(reportable, [*key, "final_stat"]).select(
        F.lit("person_status").alias("check_name"), "n"
    )
    return person.unionByName(with_status)
