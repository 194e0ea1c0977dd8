"""Cleaners for the three feeds and the lab-result and vendor-result rules.

All of these are narrow transformations (no shuffle) except the residency
flags, which join the vendor feed to the two small county lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.config import DEFAULT, RuleConfig
from caseflow.functions import (
    contains_any,
    in_set,
    parse_mdy_dash,
    parse_mdy_slash,
    parse_year_first,
    parse_ymd_first10,
    strip_upper,
)
from caseflow.operators.joins import lookup_flag

# Clean registry columns, in order, with the raw column each comes from.
REGISTRY_COLUMNS = (
    ("incident_id", "IncidentID"),
    ("person_id", "PersonId"),
    ("disease", "Disease"),
    ("dt_episode", "DtEpisode"),
    ("dt_create", "DtCreate"),
    ("dt_received", "DtReceived"),
    ("last_name", None),
    ("first_name", None),
    ("dob", None),
    ("age", "Age"),
    ("sex", "Sex"),
    ("ethnicity", "Ethnicity"),
    ("race", "Race"),
    ("address", "Address"),
    ("apt_no", "AptNo"),
    ("city", "City"),
    ("state", "State"),
    ("zip", "Zip"),
    ("cnty_of_resid", "CntyOfResid"),
    ("lhj", "LHJ"),
    ("investigator", "Investigator"),
    ("r_status", "RStatus"),
    ("dt_onset", "DtOnset"),
    ("lab_collection_date", None),
    ("dt_lab_result", "DtLabResult"),
    ("lab_result_date", None),
    ("laboratory", "Laboratory"),
)

LAB_COLUMNS = (
    "incident_id",
    "elr_dt_create",
    "elr_lab_collect",
    "elr_result_date",
    "results",
    "resulted_org",
    "lab_status",
    "performing_lab",
    "serology",
    "referring_physician",
    "ordering_facility",
)

VENDOR_COLUMNS = (
    "vendor_id",
    "last_name",
    "first_name",
    "dob",
    "age",
    "address",
    "apt_no",
    "city",
    "state",
    "zip",
    "lab_result_date",
    "lab_collection_date",
    "case_status",
)

REQUIRED_REGISTRY = ("IncidentID", "DisShort", "Disease", "FirstName", "LastName", "DOB",
                     "RStatus", "DtLabCollect", "DtLabResult", "LHJ")
REQUIRED_LABS = ("IncidentID", "DtCreate", "Disease", "ResultedTest", "ResultedOrganism",
                 "Results", "SpecimenReceivedDate", "ResultDate")
REQUIRED_VENDOR = ("participant_id", "customer_first_name", "customer_last_name",
                   "customer_birth_date", "customer_address_city", "zipcode", "cov2_result",
                   "sample_collection_time", "result_updated_time")

# Lab extracts exported with spaced headers use these names.
SPACED_LAB_NAMES = {
    "Resulted Test": "ResultedTest",
    "Resulted Organism": "ResultedOrganism",
    "Specimen Received Date": "SpecimenReceivedDate",
    "Result Date": "ResultDate",
    "Performing Facility ID": "PerformingFacilityID",
    "Provider Name": "ProviderName",
    "Facility Name": "FacilityName",
    "Local Organism Description": "LocalOrganismDescription",
    "Abnormal Flag": "AbnormalFlag",
}
LAB_EXTRACT_COLUMNS = ("IncidentID", "DtCreate", "Disease", "Results", *SPACED_LAB_NAMES.values())


def require_columns(df: DataFrame, required, feed: str) -> DataFrame:
    """Fail, naming the column, when a required raw column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{feed} extract lacks required column {missing[0]!r} (missing: {missing})")
    return df


def compact_lab_names(labs: DataFrame) -> DataFrame:
    """Rename spaced lab headers to the compact names the cleaners use."""
    present = {k: v for k, v in SPACED_LAB_NAMES.items() if k in labs.columns}
    return labs.withColumnsRenamed(present) if present else labs


# --------------------------------------------------------------------------
# Registry
# --------------------------------------------------------------------------

def keep_covid_incidents(registry: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Rows whose ``DisShort`` is exactly one of the COVID-19 codes (null dropped)."""
    return registry.where(F.col("DisShort").isin(list(cfg.disease_codes)))


def registry_values() -> dict[str, Column]:
    """The 27 clean registry columns by name, from raw rows: names upper-cased, dates parsed."""
    derived = {
        "first_name": F.upper("FirstName"),
        "last_name": F.upper("LastName"),
        "dob": parse_mdy_slash(F.col("DOB")),
        "lab_collection_date": parse_mdy_slash(F.col("DtLabCollect")),
        "lab_result_date": parse_mdy_slash(F.col("DtLabResult")),
    }
    return {name: derived[name] if raw is None else F.col(raw) for name, raw in REGISTRY_COLUMNS}


def clean_registry(registry: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """COVID-19 incidents with upper-cased names, parsed dates and the 27 registry columns."""
    return keep_covid_incidents(registry, cfg).select(*[value.alias(name) for name, value in registry_values().items()])


# --------------------------------------------------------------------------
# Labs
# --------------------------------------------------------------------------

def serology_reason(cfg: RuleConfig = DEFAULT) -> Column:
    """Why a raw lab row counts as serology: 'disease', 'test' or null (kept)."""
    by_disease = F.coalesce(F.col("Disease") == cfg.serology_disease, F.lit(False))
    by_test = contains_any(F.col("ResultedTest"), cfg.serology_test_markers)
    return F.when(by_disease, "disease").when(by_test, "test")


def exclude_serology(labs: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Drop antibody reports; rows with a null disease or test name are kept."""
    return labs.where(serology_reason(cfg).isNull())


def lab_status_expr(org: Column, res: Column, cfg: RuleConfig = DEFAULT) -> Column:
    """Ordered keyword rules from normalised organism and result text to a lab status."""
    org_null = org.isNull()
    return (
        F.when(contains_any(org, cfg.org_positive_substrings), C.POSITIVE)
        .when(in_set(org, cfg.org_positive_exact), C.POSITIVE)
        .when(contains_any(org, cfg.org_negative_substrings), C.NEGATIVE)
        .when(org_null & in_set(res, cfg.res_positive_exact), C.POSITIVE)
        .when(org_null & in_set(res, cfg.res_negative_exact), C.NEGATIVE)
        .when(org_null & contains_any(res, cfg.res_negative_substrings), C.NEGATIVE)
        .when(contains_any(org, cfg.org_invalid_substrings), C.INVALID_OR_PENDING)
        .otherwise(C.UNKNOWN)
    )


def classify_lab_results(labs: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Every lab row with its normalised texts and lab status."""
    org = strip_upper(F.col("ResultedOrganism"))
    res = strip_upper(F.col("Results"))
    return labs.select(
        F.col("IncidentID").alias("incident_id"),
        org.alias("resulted_org"),
        res.alias("results"),
        lab_status_expr(org, res, cfg).alias("lab_status"),
    )


def clean_labs(labs: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Molecular lab reports, normalised, dated, classified; the 11 lab columns."""
    kept = exclude_serology(compact_lab_names(labs), cfg)
    normal = kept.select(
        F.col("IncidentID").alias("incident_id"),
        F.col("DtCreate").cast("string").alias("elr_dt_create"),
        parse_mdy_dash(F.col("SpecimenReceivedDate")).alias("elr_lab_collect"),
        parse_mdy_dash(F.col("ResultDate")).alias("elr_result_date"),
        strip_upper(F.col("Results")).alias("results"),
        strip_upper(F.col("ResultedOrganism")).alias("resulted_org"),
        F.col("PerformingFacilityID").alias("performing_lab"),
        F.lit(C.MOLECULAR_TEST).alias("serology"),
        F.col("ProviderName").alias("referring_physician"),
        F.col("FacilityName").alias("ordering_facility"),
    )
    with_status = normal.withColumn(
        "lab_status", lab_status_expr(F.col("resulted_org"), F.col("results"), cfg)
    )
    return with_status.select(*LAB_COLUMNS)


# --------------------------------------------------------------------------
# Vendor
# --------------------------------------------------------------------------

def recode_vendor_status(raw: Column) -> Column:
    """Exactly POSITIVE or NEGATIVE become Positive or Negative; anything else is Invalid."""
    return (
        F.when(raw == C.VENDOR_POSITIVE, C.POSITIVE)
        .when(raw == C.VENDOR_NEGATIVE, C.NEGATIVE)
        .otherwise(C.INVALID)
    )


def recode_vendor_results(vendor: DataFrame) -> DataFrame:
    """Vendor id, raw result and recoded status for every vendor row."""
    return vendor.select(
        F.col("participant_id").alias("vendor_id"),
        F.col("cov2_result"),
        recode_vendor_status(F.col("cov2_result")).alias("case_status"),
    )


def flag_residency(vendor: DataFrame, cities: DataFrame, zips: DataFrame) -> DataFrame:
    """Vendor rows with ``city`` (normalised), ``county_city``, ``county_zip`` and ``check_me``.

    The city and the ZIP are tested against their lists separately. ZIPs
    compare as untrimmed text, so a ZIP that lost its leading zero is not on
    the list.
    """
    v = vendor.withColumn("city", strip_upper(F.col("customer_address_city")))
    v = lookup_flag(v, "city", cities, "city", "county_city")
    v = lookup_flag(v, "zipcode", zips, "zip", "county_zip")
    check = F.when((F.col("county_city") == 1) & (F.col("county_zip") == 1), 0).otherwise(1)
    return v.withColumn("check_me", check.cast("int"))


def residency_flags(vendor: DataFrame, cities: DataFrame, zips: DataFrame) -> DataFrame:
    """The residency flags alone, one row per vendor row."""
    return flag_residency(vendor, cities, zips).select(
        F.col("participant_id").alias("vendor_id"),
        "city",
        F.col("zipcode").alias("zip"),
        "county_city",
        "county_zip",
        "check_me",
    )


def vendor_with_flags(vendor: DataFrame, cities: DataFrame, zips: DataFrame) -> DataFrame:
    """All vendor rows in the 13 clean columns plus ``check_me``."""
    flagged = flag_residency(vendor, cities, zips)
    return flagged.select(
        F.col("participant_id").alias("vendor_id"),
        F.upper("customer_last_name").alias("last_name"),
        F.upper("customer_first_name").alias("first_name"),
        parse_year_first(F.col("customer_birth_date")).alias("dob"),
        F.col("age"),
        F.col("customer_address_line").alias("address"),
        F.col("customer_address_line2").alias("apt_no"),
        F.col("city"),
        F.col("customer_address_state").alias("state"),
        F.col("zipcode").alias("zip"),
        parse_ymd_first10(F.col("result_updated_time")).alias("lab_result_date"),
        parse_ymd_first10(F.col("sample_collection_time")).alias("lab_collection_date"),
        recode_vendor_status(F.col("cov2_result")).alias("case_status"),
        F.col("check_me"),
    )


def clean_vendor(vendor: DataFrame, cities: DataFrame, zips: DataFrame) -> DataFrame:
    """Vendor tests of county residents (city and ZIP both on the lists), 13 columns."""
    flagged = vendor_with_flags(vendor, cities, zips)
    return flagged.where(F.col("check_me") == 0).select(*VENDOR_COLUMNS)


def address_review(vendor: DataFrame, cities: DataFrame, zips: DataFrame) -> DataFrame:
    """Vendor tests whose city or ZIP is not on the county lists, 13 columns."""
    flagged = vendor_with_flags(vendor, cities, zips)
    return flagged.where(F.col("check_me") == 1).select(*VENDOR_COLUMNS)
