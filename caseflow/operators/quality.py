"""Profiling of the raw feeds: date parsing, completeness, duplicates and text review.

Distinct-value reports aggregate first and apply the parsing rule once per
distinct text afterwards, so the rule runs on the (small) set of distinct
values rather than on every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caseflow.config import DEFAULT, RuleConfig
from caseflow.functions import (
    is_blank,
    parse_mdy_dash,
    parse_mdy_slash,
    parse_year_first,
    parse_ymd_first10,
    strip_upper,
)
from caseflow.operators.cleaning import keep_covid_incidents, serology_reason

REGISTRY_DATE_COLUMNS = ("DOB", "DtLabCollect", "DtLabResult")
LAB_DATE_COLUMNS = ("SpecimenReceivedDate", "ResultDate")
VENDOR_DATE_RULES: dict[str, Callable[[Column], Column]] = {
    "customer_birth_date": parse_year_first,
    "sample_collection_time": parse_ymd_first10,
    "result_updated_time": parse_ymd_first10,
}


def _stack(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
           value_col: str = "raw") -> DataFrame:
    """One row per input row and column: (column name, value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    return df.select(F.inline(pairs)).select(F.col("c").alias(name_col), F.col("v").alias(value_col))


def distinct_parsed(df: DataFrame, cols: Sequence[str], rule: Callable[[Column], Column]) -> DataFrame:
    """Every distinct raw text of ``cols`` (pooled), its parsed date and its frequency."""
    counted = _stack(df, cols).groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("raw", rule(F.col("raw")).alias("parsed"), "n")


def parse_registry_dates(incidents: DataFrame) -> DataFrame:
    return distinct_parsed(incidents, REGISTRY_DATE_COLUMNS, parse_mdy_slash)


def parse_lab_dates(labs: DataFrame) -> DataFrame:
    return distinct_parsed(labs, LAB_DATE_COLUMNS, parse_mdy_dash)


def parse_vendor_times(vendor: DataFrame) -> DataFrame:
    counted = _stack(vendor, list(VENDOR_DATE_RULES)).groupBy("column_name", "raw").agg(
        F.count(F.lit(1)).alias("n")
    )
    parsed = None
    for c, rule in VENDOR_DATE_RULES.items():
        branch = rule(F.col("raw"))
        parsed = F.when(F.col("column_name") == c, branch) if parsed is None else parsed.when(
            F.col("column_name") == c, branch
        )
    return counted.select("column_name", "raw", parsed.alias("parsed"), "n")


def _failure_profile(df: DataFrame, table: str, rules: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One aggregation pass over ``df``; then one row per date column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c, rule in rules.items():
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & rule(F.col(c)).isNull()).alias(f"{c}__failed"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__failed").alias("n_failed"))
        for c in rules
    ])
    return one.select(F.lit(table).alias("table_name"), "n_rows", F.inline(rows)).select(
        "table_name", "column_name", "n_rows", "n_null", "n_failed"
    )


def date_parse_failures(incidents: DataFrame, labs: DataFrame, vendor: DataFrame) -> DataFrame:
    reg = _failure_profile(incidents, "incidents", {c: parse_mdy_slash for c in REGISTRY_DATE_COLUMNS})
    lab = _failure_profile(labs, "lab_reports", {c: parse_mdy_dash for c in LAB_DATE_COLUMNS})
    ven = _failure_profile(vendor, "vendor_tests", VENDOR_DATE_RULES)
    return reg.unionByName(lab).unionByName(ven)


def completeness(df: DataFrame, table: str) -> DataFrame:
    """Null and blank counts of every column of ``df`` in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        aggs.append(F.count_if(col.isNull()).alias(f"{f.name}__null"))
        blank = F.count_if(is_blank(col)) if isinstance(f.dataType, StringType) else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"{f.name}__blank"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}__null`").alias("n_null"),
                 F.col(f"`{f.name}__blank`").alias("n_blank"))
        for f in df.schema.fields
    ])
    out = one.select(F.lit(table).alias("table_name"), "n_rows", F.inline(rows))
    return out.select(
        "table_name", "column_name", "n_rows", "n_null", "n_blank",
        F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double")).alias("null_fraction"),
    )


def column_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = completeness(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """Each distinct row (null equal to null) with its number of copies, as ``copies``."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Incident ids on more than one row, with how many distinct versions the copies hold."""
    per_row = distinct_row_counts(incidents)
    per_id = per_row.groupBy("IncidentID").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    return per_id.where(F.col("n_rows") > 1).select(
        F.col("IncidentID").alias("incident_id"), "n_rows", "n_distinct_rows"
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = distinct_row_counts(df).agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct",
                 (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_reason() -> Column:
    """First failing check of a registry row: first name, then each parsed date."""
    def failed(c: str) -> Column:
        return F.col(c).isNotNull() & parse_mdy_slash(F.col(c)).isNull()
    return (
        F.when(F.col("FirstName").isNull(), "first_name")
        .when(failed("DOB"), "dob")
        .when(failed("DtLabCollect"), "lab_collection")
        .when(failed("DtLabResult"), "lab_result")
    )


def quarantine_split(incidents: DataFrame, cfg: RuleConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(quarantined, accepted) registry rows among those the cleaner keeps."""
    kept = keep_covid_incidents(incidents, cfg).withColumn("__reason", quarantine_reason())
    raw_value = (
        F.when(F.col("__reason") == "dob", F.col("DOB"))
        .when(F.col("__reason") == "lab_collection", F.col("DtLabCollect"))
        .when(F.col("__reason") == "lab_result", F.col("DtLabResult"))
    )
    bad = kept.where(F.col("__reason").isNotNull()).select(
        "IncidentID", F.col("__reason").alias("reason"), raw_value.alias("raw_value")
    )
    good = kept.where(F.col("__reason").isNull()).drop("__reason")
    return bad, good


def normalize_result_text(labs: DataFrame) -> DataFrame:
    counted = labs.groupBy(F.col("ResultedOrganism").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return counted.select("raw", strip_upper(F.col("raw")).alias("normalized"), "n")


def serology_summary(labs: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    flagged = labs.select(serology_reason(cfg).alias("reason"), F.col("ResultedTest").alias("resulted_test"))
    return flagged.where(F.col("reason").isNotNull()).groupBy("reason", "resulted_test").agg(
        F.count(F.lit(1)).alias("n")
    )


def unclassified_result_texts(labs_clean: DataFrame, top: int = 100) -> DataFrame:
    """The most frequent (organism, result) texts left Unknown by the keyword rules.

    Counting is a grouped aggregation; the top ``top`` are taken with a
    bounded top-k sort (each partition keeps only its best ``top`` rows) and
    ranked on those rows alone.
    """
    counted = labs_clean.where(F.col("lab_status") == "Unknown").groupBy("resulted_org", "results").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = [F.col("n").desc(), F.col("resulted_org").asc_nulls_first(), F.col("results").asc_nulls_first()]
    best = counted.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "resulted_org", "results", "n")
