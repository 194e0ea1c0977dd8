"""The two jobs: vendor staging and the daily case report.

Both take their inputs and output folder as arguments and are safe to rerun:
every write either replaces a table the job owns or, for archive copies,
is skipped when already present. The daily job materialises the reportable
people once (a written table cuts the lineage and serves every report and
audit), so the cleaning and resolution plan runs a single time per run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import DEFAULT, RuleConfig
from caseflow.operators import cleaning, reports
from caseflow.plans.pipeline import CaseReport
from caseflow.session import new_work_dir
from caseflow.sources import publish
from caseflow.sources.delimited import write_delimited
from caseflow.sources.publish import Published
from caseflow.sources.staging import stage_write
from caseflow.sources.tables import Feeds

StepHook = Callable[[str], None]

CASES_REPORT = "cases_by_date"
TURNAROUND_REPORT = "lab_tt_result_stats"
COMPLETE_DAYS_REPORT = "cases_by_date_complete_days"


def _noop(step: str) -> None:
    return None


@dataclass
class VendorStaging:
    staged: DataFrame
    review: DataFrame
    path: str


def vendor_staging_job(spark: SparkSession, vendor: DataFrame, cities: DataFrame, zips: DataFrame,
                       out_dir: str, export_dir: str | None = None, export_max_rows: int = 100_000,
                       on_step: StepHook = _noop) -> VendorStaging:
    """Flag residency, recode, stage the resident rows and the review list, export residents.

    The vendor feed is scanned and written once, as a table partitioned by
    ``check_me``: its two partitions are the staged resident table and the
    address review list. A stop during the write leaves the tables of the run
    before readable.
    """
    cleaning.require_columns(vendor, cleaning.REQUIRED_VENDOR, "vendor")
    on_step("validated")
    flagged = cleaning.vendor_with_flags(vendor, cities, zips)
    path = stage_write(flagged, f"{out_dir.rstrip('/')}/vendor_flagged", ("check_me",))
    on_step("flagged")
    table = spark.read.schema(flagged.schema).parquet(path)
    staged, review = (table.where(F.col("check_me") == k).select(*cleaning.VENDOR_COLUMNS) for k in (0, 1))
    if export_dir:
        write_delimited(staged, export_dir, ",", max_rows=export_max_rows)
        on_step("exported")
    return VendorStaging(staged, review, path)


@dataclass
class DailyRun:
    cases_by_date: DataFrame
    turnaround: DataFrame
    published: list[Published]


def daily_case_report_job(spark: SparkSession, feeds: Feeds, out_dir: str, run_time: datetime,
                          vendor_staged: DataFrame | None = None, publish_complete_days: bool = False,
                          cfg: RuleConfig = DEFAULT, on_step: StepHook = _noop) -> DailyRun:
    """Clean, link and resolve; publish the daily report and turnaround, current and archived.

    ``vendor_staged`` is the staged vendor table (optional). One ``run_time``
    stamps every archive copy. Rerunning with the same inputs and run time
    ends with the same files as one uninterrupted run.
    """
    cleaning.require_columns(feeds.registry, cleaning.REQUIRED_REGISTRY, "registry")
    cleaning.require_columns(cleaning.compact_lab_names(feeds.labs), cleaning.REQUIRED_LABS, "labs")
    on_step("validated")
    out = out_dir.rstrip("/")
    stamp = publish.run_stamp(run_time)
    work = new_work_dir(spark, f"daily-report-{stamp}")
    report = CaseReport(feeds, cfg, vendor_clean=vendor_staged, use_vendor=vendor_staged is not None)
    report.reportable.write.mode("overwrite").parquet(f"{work}/reportable")
    on_step("resolved")
    reportable = spark.read.parquet(f"{work}/reportable")
    reports.cases_by_date(reportable).write.mode("overwrite").parquet(f"{work}/{CASES_REPORT}")
    reports.turnaround_stats(reportable).write.mode("overwrite").parquet(f"{work}/{TURNAROUND_REPORT}")
    on_step("reported")
    cases = spark.read.parquet(f"{work}/{CASES_REPORT}")
    tt = spark.read.parquet(f"{work}/{TURNAROUND_REPORT}")
    published = publish.publish_report(spark, cases, out, CASES_REPORT, stamp)
    on_step("published_cases")
    published += publish.publish_report(spark, tt, out, TURNAROUND_REPORT, stamp, order_by=None)
    on_step("published_turnaround")
    if publish_complete_days:
        published += publish.publish_report(spark, reports.complete_days(cases), out, COMPLETE_DAYS_REPORT, stamp)
        on_step("published_complete_days")
    return DailyRun(cases, tt, published)
