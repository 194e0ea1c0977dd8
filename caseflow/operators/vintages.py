"""The daily report as it looked on earlier days, from the days on which rows were recorded.

Every combined record gets the days between which it existed: ``known_from``
(inclusive) and ``known_until`` (exclusive, null if it still exists). One pass
over the feeds then serves any number of report dates.

An incident stands without lab columns until its first lab report is recorded,
and a vendor test stands alone until its person's first incident is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT, RuleConfig
from caseflow.functions import null_safe_on, parse_mdy_slash
from caseflow.operators import linking, reports, resolution
from caseflow.operators.linking import PERSON_KEY

ALWAYS = "0001-01-01"
"""Recording day of rows without a readable one: they count as recorded from the start."""

MONTH_ENDS = tuple(date(2020 + m // 12, m % 12 + 1, 1) - timedelta(days=1) for m in range(3, 15))
"""The last days of March 2020 to February 2021."""


def _recorded(day: Column) -> Column:
    return F.coalesce(day, F.lit(ALWAYS).cast("date"))


def dated_records(registry_clean: DataFrame, labs_clean: DataFrame, vendor_clean: DataFrame,
                  cfg: RuleConfig = DEFAULT) -> DataFrame:
    """The combined records of every report date, with ``known_from`` and ``known_until``."""
    created = _recorded(parse_mdy_slash(F.col("dt_create")))
    reported = _recorded(parse_mdy_slash(F.col("elr_dt_create")))
    never = F.lit(None).cast("date")

    linked = linking.link_labs(registry_clean, labs_clean, cfg).withColumns(
        {"known_from": F.greatest(created, reported), "known_until": never})
    first_report = labs_clean.where(F.col("incident_id").isNotNull()).groupBy("incident_id").agg(
        F.min(reported).alias("known_until"))
    unreported = linking.link_labs(registry_clean, labs_clean.where(F.lit(False)), cfg)
    before = unreported.withColumn("known_from", created).join(first_report, "incident_id").where(
        F.col("known_from") < F.col("known_until"))

    first_incident = registry_clean.groupBy(*PERSON_KEY).agg(F.min(created).alias("known_until"))
    tests = vendor_clean.withColumn("known_from", _recorded(F.col("lab_result_date")))
    alone = tests.join(first_incident, null_safe_on(tests, first_incident, PERSON_KEY), "left").where(
        F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until"))
    ).select(*[tests[c] for c in tests.columns], "known_until")

    registry = linking.derive_case_status(linked.unionByName(before), cfg)
    return linking.combined_records(registry, alone, ("known_from", "known_until"), cfg)


def report_vintages(records: DataFrame, as_of: Sequence[date] = MONTH_ENDS) -> DataFrame:
    """Daily counts by final status as they stood on each ``as_of`` date.

    ``records`` are those of ``dated_records``. They carry their present values;
    only whether they were recorded yet depends on the date.
    """
    dates = F.array(*[F.lit(day) for day in sorted(set(as_of))])
    known = F.filter(dates, lambda day: (F.col("known_from") <= day)
                     & (F.col("known_until").isNull() | (day < F.col("known_until"))))
    seen = records.withColumn("as_of", F.explode(known))
    people = resolution.chosen_records(seen, ("as_of", *PERSON_KEY))
    return reports.daily_counts(resolution.reportable_persons(people), ["as_of"]).drop("pct_pos_per_day")


def reporting_delays(records: DataFrame) -> DataFrame:
    """People per collection date and days until their chosen record was recorded.

    ``records`` are those of ``dated_records``. People whose record has no
    readable recording day are left out.
    """
    people = resolution.reportable_persons(resolution.chosen_records(
        records.where(F.col("known_until").isNull()), payload=("known_from",)))
    delay = F.datediff("known_from", "lab_collection_date")
    return people.where(F.col("known_from") > F.lit(ALWAYS).cast("date")).groupBy(
        "lab_collection_date", delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("n"))


def report_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two sets of daily counts side by side, 0 where one lacks the date."""
    statuses = ("negative", "positive", "unknown")

    def named(counts: DataFrame, when: str) -> DataFrame:
        return counts.select("lab_collection_date", *[F.col(f"{s}_per_day").alias(f"{s}_{when}") for s in statuses])

    both = named(before, "before").join(named(after, "after"), "lab_collection_date", "full")
    return both.fillna(0)
