"""What each incident and vendor test contributes to the daily report, so that it can be withdrawn again.

An entry is one person's best record from one incident or from their vendor tests. A person's place in the
report follows from their entries alone, so a change recounts only the people whose entries it touches.
Everything kept here is cut down to what decides the counts, since all of it is shuffled with each change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.config import DEFAULT, RuleConfig
from caseflow.functions import ratio_half_even
from caseflow.operators import cleaning, linking, reports, resolution
from caseflow.operators.linking import PERSON_KEY

PERSON = "person"
"""A hash of the person key. People who share one are placed and recounted together, but never counted as one."""

ENTRY_KEY = (PERSON, *PERSON_KEY, "undated")
"""A person as the report counts them, and whether their birth date was missing: vendor tests tell the two apart."""

COUNTS = ("negative_per_day", "positive_per_day", "unknown_per_day")
HELD_COLUMNS = ("first_name", "last_name", "dob", "disease", "r_status", "lab_collection_date", "lhj", "zip")
"""What has to be kept of a registry row to count it again later, and by jurisdiction or ZIP code."""

LINKS = "incident_id bigint, lab_status string, elr_lab_collect date"
_CHOICE = "struct<rank: int, missing: boolean, date: date>"
_STATUSES = (C.POSITIVE, C.NEGATIVE, C.UNKNOWN)
"""The case statuses in the order of their rank in person resolution."""


def _keyed(rows: DataFrame, cfg: RuleConfig) -> DataFrame:
    undated = F.col("dob").isNull()
    known = rows.where(F.col("first_name").isNotNull()).withColumn("undated", undated)
    return known.withColumn("dob", F.coalesce("dob", F.lit(cfg.default_dob).cast("date"))).withColumn(PERSON, F.xxhash64(*PERSON_KEY))


def held_rows(incidents: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Raw registry rows as they are kept. Incidents of other diseases keep their id and time only, to replace earlier versions."""
    counts, values = F.col("DisShort").isin(list(cfg.disease_codes)), cleaning.registry_values()
    return incidents.select("IncidentID", *[F.when(counts, values[c]).alias(c) for c in HELD_COLUMNS], "extracted_at")


def lab_links(labs_clean: DataFrame) -> DataFrame:
    """The facts that cleaned lab reports add to their incident; they may repeat."""
    return labs_clean.where(F.col("incident_id").isNotNull()).select("incident_id", "lab_status", "elr_lab_collect")


def merged_links(links: DataFrame, placed_by: Sequence[str] = ()) -> DataFrame:
    """The earliest report of each lab status of an incident, which is all that can decide a person's place."""
    return links.groupBy(*placed_by, "incident_id", "lab_status").agg(F.min("elr_lab_collect").alias("elr_lab_collect"))


def _choice() -> Column:
    """Orders a person's records as person resolution does, as far as status and date go; those that never count come last."""
    rank, date = resolution.status_rank(F.col("case_status")), F.col("lab_collection_date")
    return F.struct(F.coalesce(rank, F.lit(len(_STATUSES))).alias("rank"), date.isNull().alias("missing"), date.alias("date"))


def _entries(rows: DataFrame, registered: bool, now: Column) -> DataFrame:
    own = F.col("incident_id") if registered else F.lit(None).cast("bigint")
    return rows.select(*ENTRY_KEY, F.lit(registered).alias("registered"), own.alias("incident_id"),
                       F.lit(None).cast(_CHOICE).alias("before"), now.cast(_CHOICE).alias("now"), F.lit(True).alias("new"))


def registry_entries(held: DataFrame, links: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """The entries of people in kept registry rows; several for an incident until they are merged.

    Incidents that never count have entries all the same, since a person in the registry takes no vendor tests.
    """
    held = held.withColumnRenamed("IncidentID", "incident_id")
    registry = held.select(*[F.col(c) if c in held.columns else F.lit(None).cast("string").alias(c) for c, _ in cleaning.REGISTRY_COLUMNS])
    registry = registry.withColumn("lab_result_date", F.lit(None).cast("date"))
    labs = links.select(*[F.col(c) if c in links.columns else F.lit(None).cast("date" if c == "elr_result_date" else "string").alias(c)
                          for c in cleaning.LAB_COLUMNS])
    counted = linking.derive_case_status(linking.link_labs(registry, labs, cfg), cfg)
    unlinked = registry.where(F.coalesce(F.col("r_status") == cfg.out_of_state, F.lit(True)))
    unlinked = unlinked.withColumns({"case_status": F.lit(None).cast("string"), "lab_collection_date": F.lit(None).cast("date")})
    return _entries(_keyed(counted, cfg), True, _choice()).unionByName(_entries(_keyed(unlinked, cfg), True, _choice()))


def withdrawn_entries(held: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Marks that end the entries of kept registry rows, unless new entries take their place."""
    return _entries(_keyed(held.withColumnRenamed("IncidentID", "incident_id"), cfg), True, F.lit(None))


def vendor_entries(vendor_clean: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """The entries of people in the cleaned vendor tests, whether or not the registry has the person."""
    return _entries(_keyed(vendor_clean, cfg), False, _choice())


def held_entries(merged: DataFrame) -> DataFrame:
    """Merged entries as the next change finds them."""
    return merged.where(F.col("now").isNotNull()).withColumns({
        "before": F.col("now"), "now": F.lit(None).cast(_CHOICE), "new": F.lit(False)})


def merged_entries(entries: DataFrame, placed_by: Sequence[str] = ()) -> DataFrame:
    """One entry per person and incident, as it was before the new ones came and as it is now; null where there is none."""
    now = F.when(F.bool_or("new"), F.min("now")).otherwise(F.min("before"))
    return entries.groupBy(*placed_by, *ENTRY_KEY, "registered", "incident_id").agg(
        F.min("before").alias("before"), now.alias("now"), F.bool_or("new").alias("new"))


def changed_totals(merged: DataFrame) -> DataFrame:
    """By how much the people of merged entries, all entries of each, change the daily totals."""
    states = F.explode(F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(state).alias("choice")) for sign, state in ((-1, "before"), (1, "now"))]))
    entries = merged.select(*ENTRY_KEY, "registered", states.alias("state")).select("*", "state.*").where(F.col("choice").isNotNull())
    by_key = entries.groupBy("sign", *ENTRY_KEY).agg(
        F.bool_or("registered").alias("registered"), F.min(F.when(F.col("registered"), F.col("choice"))).alias("own"), F.min("choice").alias("any"))
    chosen = F.min(F.when(F.col("registered"), F.col("own")).otherwise(F.col("any"))).alias("chosen")
    people = by_key.groupBy("sign", PERSON, *PERSON_KEY).agg(chosen).where(F.col("chosen.rank") < len(_STATUSES)).select(
        "sign", F.get(F.array(*map(F.lit, _STATUSES)), F.col("chosen.rank")).alias("final_stat"), F.col("chosen.date").alias("lab_collection_date"))
    counts = reports.daily_counts(resolution.reportable_persons(people), by=("sign",))
    return counts.select("lab_collection_date", *[(F.col("sign") * F.col(c)).alias(c) for c in COUNTS])


def revised_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` with what some people contributed before withdrawn and what they do now added."""
    summed = totals.unionByName(changes).groupBy("lab_collection_date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return summed.where(" + ".join(COUNTS) + " > 0")


def report_of(totals: DataFrame) -> DataFrame:
    """The daily report, with running totals and positivity, from its daily totals."""
    daily = totals.withColumn("all_test_per_day", F.expr(" + ".join(COUNTS)))
    return reports.add_running_totals(daily.withColumn(
        "pct_pos_per_day", ratio_half_even(F.col("positive_per_day"), F.col("all_test_per_day"))))
