"""Linking the feeds: vendor-only tests, registry-lab links, case status and the combined records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.config import DEFAULT, RuleConfig
from caseflow.functions import in_set, null_safe_on
from caseflow.operators.cleaning import LAB_COLUMNS, REGISTRY_COLUMNS

PERSON_KEY = ("first_name", "last_name", "dob")

COMBINED_COLUMNS = (
    "source",
    "record_id",
    "first_name",
    "last_name",
    "dob",
    "case_status",
    "lab_collection_date",
    "lab_result_date",
)

# Registry and lab columns that reports split by; vendor rows carry only zip.
# Their order is also the final tie-break between equally early records.
PAYLOAD_COLUMNS = ("performing_lab", "lhj", "zip", "sex", "race", "ethnicity", "city")

SOURCE_REGISTRY = "registry"
SOURCE_VENDOR = "vendor"


def registry_person_keys(registry_clean: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Distinct person keys of the cleaned registry.

    De-duplicating first means a person with many incidents (or a test
    placeholder recurring all year) sends one key, not all its rows, into
    the join that follows; the distinct itself is combined map-side.
    """
    return registry_clean.select(*key).distinct()


def vendor_only(vendor_clean: DataFrame, registry_clean: DataFrame,
                key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Vendor rows whose person key matches no cleaned registry row (null equals null)."""
    keys = registry_person_keys(registry_clean, key)
    return vendor_clean.join(keys, null_safe_on(vendor_clean, keys, key), "left_anti")


def keep_reportable_status(registry_clean: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Drop incidents whose registry status is null or exactly Out of State."""
    return registry_clean.where(
        F.col("r_status").isNotNull() & (F.col("r_status") != cfg.out_of_state)
    )


def link_labs(registry_clean: DataFrame, labs_clean: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Each kept incident once per matching lab report, or once with null lab columns.

    Written as an inner join plus an anti join on the distinct lab incident
    ids rather than as one left outer join: adaptive execution can split a
    skewed key on either side of an inner join, but not on the non-preserved
    side of an outer join, and an incident with very many reports would
    otherwise land in a single task. Both joins compare ids null-safely, though
    lab ids are never null here: a plain equality would add a filter to one
    side only, and Spark could not shuffle the registry once for both.
    """
    reg = keep_reportable_status(registry_clean, cfg)
    labs = labs_clean.where(F.col("incident_id").isNotNull()).withColumnRenamed("incident_id", "lab_incident_id")
    same_incident = F.col("incident_id").eqNullSafe(F.col("lab_incident_id"))
    matched = reg.join(labs, same_incident, "inner")
    lab_ids = labs.select("lab_incident_id").distinct()
    order = [name for name, _ in REGISTRY_COLUMNS] + list(LAB_COLUMNS[1:])
    lab_types = {f.name: f.dataType for f in labs.schema.fields if f.name != "lab_incident_id"}
    unmatched = reg.join(lab_ids, same_incident, "left_anti").select(
        *[F.col(c) if c not in lab_types else F.lit(None).cast(lab_types[c]).alias(c) for c in order])
    linked = matched.select(*order).unionByName(unmatched)
    return linked.withColumns({
        "lab_collection_date": F.coalesce("lab_collection_date", "elr_lab_collect"),
        "lab_result_date": F.coalesce("lab_result_date", "elr_result_date"),
    })


def case_status_expr(cfg: RuleConfig = DEFAULT):
    """Case status from registry status, lab status and disease, first rule wins."""
    r_status = F.col("r_status")
    lab = F.col("lab_status")
    disease = F.col("disease")
    inconclusive = lab.isNull() | in_set(lab, (C.INVALID_OR_PENDING, C.UNKNOWN))
    other_status = ~in_set(r_status, (cfg.confirmed, cfg.not_a_case_lower))
    is_np = F.coalesce(disease == cfg.non_positive_disease, F.lit(False))
    return (
        F.when(r_status == cfg.confirmed, C.POSITIVE)
        .when(r_status == cfg.not_a_case, C.NEGATIVE)
        .when(inconclusive & other_status & is_np, C.NEGATIVE)
        .when(inconclusive & other_status & disease.isNotNull() & ~is_np, C.UNKNOWN)
        .otherwise(lab)
    )


def derive_case_status(linked: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """``linked`` with ``case_status`` added."""
    return linked.withColumn("case_status", case_status_expr(cfg))


def combined_records(linked_status: DataFrame, vendor_only_rows: DataFrame | None = None,
                     payload: Sequence[str] = (), cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Registry and vendor-only rows in one table, with optional extra columns.

    ``payload`` names registry or lab columns to carry along for reports that
    split by them; vendor rows have null for those they lack.
    """
    reg = linked_status.select(
        F.lit(SOURCE_REGISTRY).alias("source"),
        F.col("incident_id").cast("string").alias("record_id"),
        "first_name", "last_name", "dob", "case_status",
        "lab_collection_date", "lab_result_date",
        *payload,
    )
    rows = reg
    if vendor_only_rows is not None:
        ven_payload = [
            (F.col(c) if c in vendor_only_rows.columns else F.lit(None).cast(reg.schema[c].dataType)).alias(c)
            for c in payload
        ]
        ven = vendor_only_rows.select(
            F.lit(SOURCE_VENDOR).alias("source"),
            F.col("vendor_id").alias("record_id"),
            "first_name", "last_name", "dob", "case_status",
            "lab_collection_date", "lab_result_date",
            *ven_payload,
        )
        rows = reg.unionByName(ven)
    rows = rows.where(F.col("first_name").isNotNull())
    return rows.withColumn("dob", F.coalesce(F.col("dob"), F.lit(cfg.default_dob).cast("date")))


def combine_sources(linked_status: DataFrame, vendor_only_rows: DataFrame | None = None,
                    cfg: RuleConfig = DEFAULT) -> DataFrame:
    """The eight combined columns: source, record id, person key, status and dates."""
    return combined_records(linked_status, vendor_only_rows, (), cfg).select(*COMBINED_COLUMNS)
