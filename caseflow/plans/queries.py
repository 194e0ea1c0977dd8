"""Named queries over a folder of feed tables.

Each function takes a Spark session and the folder holding the parquet
tables and returns a lazy DataFrame. They are thin: the work is in the
operators, wired by ``CaseReport``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import (
    audits,
    cleaning,
    cluster_scan,
    corrections,
    disposition,
    drift,
    labs,
    linking,
    matching,
    modeling,
    outbreaks,
    persons,
    quality,
    reports,
    transmission,
    versions,
    vintages,
)
from caseflow.plans import jobs
from caseflow.plans.pipeline import CaseReport
from caseflow.session import new_work_dir
from caseflow.sources import publish, staging
from caseflow.sources.delimited import read_export, write_delimited
from caseflow.sources.tables import Feeds


def _report(spark: SparkSession, folder: str, **kw) -> CaseReport:
    return CaseReport(Feeds.from_folder(spark, folder), **kw)


# ---- cleaning ---------------------------------------------------------------

def clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).registry


def clean_labs(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).labs


def classify_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.classify_lab_results(Feeds.from_folder(spark, folder).labs)


def exclude_serology(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.exclude_serology(Feeds.from_folder(spark, folder).labs)


def flag_residency(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds.from_folder(spark, folder)
    return cleaning.residency_flags(f.vendor, f.cities, f.zips)


def recode_vendor_results(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.recode_vendor_results(Feeds.from_folder(spark, folder).vendor)


def clean_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).vendor


def address_review(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).address_review


# ---- linking and resolution -----------------------------------------------------

def vendor_only(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).vendor_only


def link_labs(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).linked


def derive_case_status(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).linked_status


def combine_sources(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).combined


def person_status(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).person_status


def one_record_per_person(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).persons


def reportable_persons(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).reportable


# ---- reports ----------------------------------------------------------------

def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_counts(_report(spark, folder).reportable)


def cases_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).cases_by_date


def complete_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complete_days(_report(spark, folder).cases_by_date)


def turnaround_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).turnaround


# ---- audits ------------------------------------------------------------------

def audit_domains(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return audits.audit_domains(r.registry, r.vendor_only)


def audit_lab_recode(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_lab_recode(_report(spark, folder).labs)


def audit_status_rules(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_status_rules(_report(spark, folder).linked_status)


def audit_people_by_status(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return audits.audit_people_by_status(r.linked_status, r.combined)


def audit_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_status_funnel(_report(spark, folder).combined)


def audit_missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_missing_dates(_report(spark, folder).persons)


def audit_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_duplicates(_report(spark, folder).reportable)


# ---- raw-feed quality -----------------------------------------------------------

def parse_registry_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_registry_dates(Feeds.from_folder(spark, folder).registry)


def parse_lab_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_lab_dates(Feeds.from_folder(spark, folder).labs)


def parse_vendor_times(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_vendor_times(Feeds.from_folder(spark, folder).vendor)


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds.from_folder(spark, folder)
    return quality.date_parse_failures(f.registry, f.labs, f.vendor)


def _raw_tables(spark: SparkSession, folder: str) -> dict:
    f = Feeds.from_folder(spark, folder, with_deltas=True)
    return {"incidents": f.registry, "lab_reports": f.labs, "vendor_tests": f.vendor,
            "registry_deltas": f.deltas}


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_completeness(_raw_tables(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_rows(_raw_tables(spark, folder))


def duplicate_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_incidents(Feeds.from_folder(spark, folder).registry)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantined and the accepted incidents, and returns the quarantine table."""
    path = new_work_dir(spark, "quarantine")
    bad, accepted = quality.quarantine_split(Feeds.from_folder(spark, folder).registry)
    staging.stage_write(accepted, f"{path}/accepted")
    staging.stage_write(bad, f"{path}/quarantined")
    return staging.stage_read(spark, f"{path}/quarantined")


def normalize_result_text(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_result_text(Feeds.from_folder(spark, folder).labs)


def serology_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.serology_summary(Feeds.from_folder(spark, folder).labs)


def unclassified_result_texts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unclassified_result_texts(_report(spark, folder).labs)


# ---- lab-side reports -----------------------------------------------------------

def labs_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return labs.labs_per_incident(r.registry, r.labs)


def orphan_lab_reports(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return labs.orphan_lab_reports(r.feeds.registry, r.labs)


def incidents_without_labs(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return labs.incidents_without_labs(r.registry, r.labs)


def facility_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return labs.facility_daily_volume(_report(spark, folder).labs)


def late_lab_reports(spark: SparkSession, folder: str) -> DataFrame:
    return labs.late_lab_reports(_report(spark, folder).labs)


def reporting_delay_triangle(spark: SparkSession, folder: str) -> DataFrame:
    return labs.reporting_delay_triangle(_report(spark, folder).registry)


# ---- person-level reviews -------------------------------------------------------

def persons_multiple_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return persons.persons_multiple_incidents(_report(spark, folder).registry)


def repeat_vendor_testers(spark: SparkSession, folder: str) -> DataFrame:
    return persons.repeat_vendor_testers(_report(spark, folder).vendor)


def status_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return persons.status_conversions(_report(spark, folder).combined)


def vendor_registry_overlap(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return persons.vendor_registry_overlap(r.vendor, r.registry)


def person_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return persons.person_timeline(_report(spark, folder).combined)


def negative_turnaround_records(spark: SparkSession, folder: str) -> DataFrame:
    return persons.negative_turnaround_records(_report(spark, folder).reportable)


# ---- report breakdowns ----------------------------------------------------------

def cases_by_date_by_jurisdiction(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cases_by_date(_report(spark, folder).reportable_with(["lhj"]), by=["lhj"])


def cases_by_date_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cases_by_date(_report(spark, folder).reportable, by=["source"])


def cases_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cases_by_zip(_report(spark, folder).reportable_with(["zip"]))


def cases_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cases_by_age_band(_report(spark, folder).reportable)


def cases_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cases_by_demographics(_report(spark, folder).reportable_with(["sex", "race", "ethnicity"]))


def weekly_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_case_counts(_report(spark, folder).reportable)


def daily_counts_dense(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_counts_dense(_report(spark, folder).reportable)


def rolling_7day_positivity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_7day_positivity(_report(spark, folder).reportable)


def turnaround_by_performing_lab(spark: SparkSession, folder: str) -> DataFrame:
    rep = _report(spark, folder).reportable_with(["performing_lab"])
    return reports.turnaround_stats(rep, by=["performing_lab"]).select(
        "performing_lab", *reports.TURNAROUND_COLUMNS)


def turnaround_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnaround_by_week(_report(spark, folder).reportable)


# ---- registry versions ----------------------------------------------------------

def _versions_input(spark: SparkSession, folder: str):
    f = Feeds.from_folder(spark, folder, with_deltas=True)
    return f.registry, f.deltas


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the merged registry as the current table and returns it."""
    path = f"{new_work_dir(spark, 'registry')}/current"
    staging.stage_write(versions.registry_upsert(*_versions_input(spark, folder)), path)
    return staging.stage_read(spark, path)


def registry_as_of(spark: SparkSession, folder: str, as_of: str = "2020-10-01 00:00:00") -> DataFrame:
    return versions.registry_as_of(*_versions_input(spark, folder), as_of=as_of)


def status_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.status_change_history(*_versions_input(spark, folder))


def registry_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return versions.registry_change_summary(*_versions_input(spark, folder))


# ---- the report over time and its leads ------------------------------------------

def report_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts as they looked at each month's end, to see how recent days fill in."""
    r = _report(spark, folder)
    return vintages.report_vintages(vintages.dated_records(r.registry, r.labs, r.vendor))


def report_revisions(spark: SparkSession, folder: str, as_of: str = "2020-10-01 00:00:00") -> DataFrame:
    """Daily counts from the registry as of a time, beside those after all re-extracts."""
    f = Feeds.from_folder(spark, folder)
    incidents, deltas = _versions_input(spark, folder)
    registries = (versions.registry_as_of(incidents, deltas, as_of), versions.registry_upsert(incidents, deltas))
    return vintages.report_revisions(*[
        reports.daily_counts(CaseReport(replace(f, registry=registry)).reportable) for registry in registries])


def record_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the report counts each incident and vendor test, or where it dropped out."""
    r = _report(spark, folder)
    return disposition.record_disposition(r.feeds.registry, r.registry, linking.keep_reportable_status(r.registry),
                                          r.feeds.vendor, r.vendor, r.vendor_only, r.combined)


def infection_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's separate infections, so that reinfections can be counted."""
    return outbreaks.infection_episodes(_report(spark, folder).combined)


def tests_by_infection(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated test of an infected person with the infection nearest in time."""
    r = _report(spark, folder)
    return outbreaks.tests_by_infection(outbreaks.infection_episodes(r.combined), outbreaks.person_tests(r.registry, r.labs, r.vendor))


def facility_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ordering facilities where several people tested positive within two weeks."""
    return outbreaks.facility_clusters(_report(spark, folder).linked_status)


def suggest_address_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """A county city and ZIP for each vendor test held back for address review."""
    r = _report(spark, folder)
    return corrections.suggest_address_corrections(r.address_review, r.feeds.cities, r.feeds.zips)


# ---- jobs, staging and publishing ----------------------------------------------

DEFAULT_RUN_TIME = datetime(2021, 3, 2, 6, 0)


def _vendor_staged(spark: SparkSession, f: Feeds, out: str, export_dir: str | None = None,
                   export_max_rows: int = 100_000) -> jobs.VendorStaging:
    return jobs.vendor_staging_job(spark, f.vendor, f.cities, f.zips, out, export_dir, export_max_rows)


def vendor_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor job: stage residents, list doubtful addresses, export residents."""
    out = new_work_dir(spark, "vendor_staging")
    return _vendor_staged(spark, Feeds.from_folder(spark, folder), out, export_dir=f"{out}/export").staged


def stage_vendor_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds.from_folder(spark, folder)
    path = f"{new_work_dir(spark, 'stage')}/vendor_staged"
    staging.stage_write(cleaning.clean_vendor(f.vendor, f.cities, f.zips), path)
    return staging.stage_read(spark, path)


def export_vendor_csv(spark: SparkSession, folder: str, max_rows: int = 100_000) -> DataFrame:
    f = Feeds.from_folder(spark, folder)
    path = f"{new_work_dir(spark, 'export')}/vendor_clean"
    write_delimited(cleaning.clean_vendor(f.vendor, f.cities, f.zips), path, ",", max_rows=max_rows)
    return read_export(spark, path)


def daily_case_report(spark: SparkSession, folder: str, run_time: datetime | None = None,
                      out_dir: str | None = None, publish_complete_days: bool = False) -> DataFrame:
    """The whole daily job; returns the published daily report."""
    out = out_dir or new_work_dir(spark, "daily_case_report")
    f = Feeds.from_folder(spark, folder)
    staged = _vendor_staged(spark, f, f"{out}/_vendor").staged
    run = jobs.daily_case_report_job(spark, f, out, run_time or datetime.now(), vendor_staged=staged,
                                     publish_complete_days=publish_complete_days)
    return run.cases_by_date


def publish_reports(spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME,
                    out_dir: str | None = None) -> DataFrame:
    """Run the daily job and describe the four files it published."""
    out = out_dir or new_work_dir(spark, "publish_reports")
    f = Feeds.from_folder(spark, folder)
    staged = _vendor_staged(spark, f, f"{out}/_vendor").staged
    run = jobs.daily_case_report_job(spark, f, out, run_time, vendor_staged=staged)
    return publish.published_frame(spark, run.published)


class StopRun(RuntimeError):
    """Raised by a step hook to stop a run part-way."""


def daily_report_restart(spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME,
                         stop_after: str = "published_cases") -> DataFrame:
    """Stop the daily job after ``stop_after``, start it again, and start it a third time.

    Returns what the last run published; the published files equal those of
    one uninterrupted run.
    """
    out = new_work_dir(spark, "daily_report_restart")
    f = Feeds.from_folder(spark, folder)

    def stop(step: str) -> None:
        if step == stop_after:
            raise StopRun(step)

    staged = _vendor_staged(spark, f, f"{out}/_vendor").staged
    try:
        jobs.daily_case_report_job(spark, f, out, run_time, vendor_staged=staged, on_step=stop)
    except StopRun:
        pass
    jobs.daily_case_report_job(spark, f, out, run_time, vendor_staged=staged)
    run = jobs.daily_case_report_job(spark, f, out, run_time, vendor_staged=staged)
    return publish.published_frame(spark, run.published)


# ---- approximate monitoring -------------------------------------------------------


def month_ranges(first: date = date(2020, 3, 1), months: int = 12) -> list[tuple[date, date]]:
    """Every range from the first day of a month to the last day of the same or a later month."""
    starts = [date(first.year + (first.month - 1 + m) // 12, (first.month - 1 + m) % 12 + 1, 1) for m in range(months + 1)]
    return [(a, b - timedelta(days=1)) for k, a in enumerate(starts) for b in starts[k + 1:]]


# ---- person matching ------------------------------------------------------------

def fuzzy_person_match(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return matching.fuzzy_person_match(r.registry, r.vendor)


def person_clusters(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return matching.person_clusters(spark, r.combined, r.registry)


# ---- estimates ------------------------------------------------------------------

def nowcast_recent_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the small table of delays first, since the estimate reads it several times."""
    r = _report(spark, folder)
    path = f"{new_work_dir(spark, 'nowcast')}/delays"
    staging.stage_write(vintages.reporting_delays(vintages.dated_records(r.registry, r.labs, r.vendor)), path)
    return modeling.nowcast_recent_cases(staging.stage_read(spark, path))


def forecast_daily_cases(spark: SparkSession, folder: str) -> DataFrame:
    r = _report(spark, folder)
    return modeling.forecast_daily_cases(r.cases_by_date, modeling.extract_day(r.feeds.registry))


def reproduction_number(spark: SparkSession, folder: str) -> DataFrame:
    """How many people one infected person goes on to infect, for each day, with its range."""
    r = _report(spark, folder)
    return transmission.reproduction_number(reports.daily_counts(r.reportable), modeling.extract_day(r.feeds.registry))


def infection_date_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """On which days the people counted positive were infected."""
    r = _report(spark, folder)
    return transmission.infection_date_estimate(reports.daily_counts(r.reportable), modeling.extract_day(r.feeds.registry))


def zip_outbreak_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Areas and periods with more positive people than chance explains. The scan reads a small written table of counts."""
    r = _report(spark, folder)
    path = f"{new_work_dir(spark, 'outbreak-scan')}/cases"
    staging.stage_write(cluster_scan.area_cases(r.reportable_with(["zip"]), modeling.extract_day(r.feeds.registry)), path)
    return cluster_scan.zip_outbreak_scan(staging.stage_read(spark, path))


def extract_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Registry columns whose make-up changed from one month of re-extracts to the next."""
    return drift.extract_drift(Feeds.from_folder(spark, folder, with_deltas=True).deltas)


def positivity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    rep = _report(spark, folder).reportable_with(["lhj", "performing_lab"])
    return modeling.positivity_anomalies(rep)


def result_text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.result_text_classifier(_report(spark, folder).labs)


# ---- further reports ------------------------------------------------------------

def lab_volume_by_test_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lab volume and positivity by test family (PCR, NAA, antigen, antibody)."""
    return labs.lab_volume_by_test_type(Feeds.from_folder(spark, folder).labs)


def persons_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Reportable people per normalised residence city, flagged when on the county list."""
    r = _report(spark, folder)
    return reports.persons_by_city(r.reportable_with(["city"]), r.feeds.cities)
