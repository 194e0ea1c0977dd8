"""Publishing reports as current files and stamped archive copies.

A report is written by Spark as one sorted partition into a staging folder
(its name starts with an underscore, so readers skip it), and the single part
file is then renamed to its published name. Readers therefore never see a
partial file. The current copy replaces the previous one in a single rename;
an archive copy that already exists is left untouched, so rerunning a run
with the same run time adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources import files
from caseflow.sources.delimited import write_delimited

STAGING = "_staging_"
ARCHIVE = "archive"


def run_stamp(run_time: datetime) -> str:
    """The run time as ``yyyyMMdd_HHmm``, the one stamp for every file of a run."""
    return run_time.strftime("%Y%m%d_%H%M")


@dataclass(frozen=True)
class Published:
    report: str
    copy: str
    name: str
    n_rows: int


def _write_single_csv(spark: SparkSession, df: DataFrame, order_by: str | None, staging: str) -> str:
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(order_by)
    write_delimited(one, staging, ",")
    return files.single_part_file(spark, staging)


def publish_report(spark: SparkSession, df: DataFrame, out_dir: str, report: str, stamp: str,
                   order_by: str | None = "lab_collection_date") -> list[Published]:
    """Write ``df`` as ``archive/<report>_<stamp>.csv`` (if absent) and ``<report>.csv``.

    ``df`` should be a small, already materialised report (one row per day or
    a single summary row); it is written as one file.
    """
    out = out_dir.rstrip("/")
    n = df.count()
    archive_name = f"{ARCHIVE}/{report}_{stamp}.csv"
    archive_path = f"{out}/{archive_name}"
    staging = f"{out}/{STAGING}{report}_{stamp}_archive"  # written anew in any case, so a stopped run leaves nothing
    part = _write_single_csv(spark, df, order_by, staging)
    if not files.rename_if_absent(spark, part, archive_path) and not files.exists(spark, archive_path):
        raise RuntimeError(f"could not move {part} to {archive_path}")
    files.remove_own(spark, staging)
    staging = f"{out}/{STAGING}{report}_{stamp}_current"
    part = _write_single_csv(spark, df, order_by, staging)
    files.rename_replacing(spark, part, f"{out}/{report}.csv")
    files.remove_own(spark, staging)
    return [Published(report, "current", f"{report}.csv", n), Published(report, "archive", archive_name, n)]


def publish_current(spark: SparkSession, df: DataFrame, out_dir: str, report: str,
                    order_by: str | None = "lab_collection_date") -> Published:
    """Replace ``<report>.csv`` with ``df`` in one rename (no archive copy)."""
    out = out_dir.rstrip("/")
    staging = f"{out}/{STAGING}{report}_current"
    part = _write_single_csv(spark, df, order_by, staging)
    files.rename_replacing(spark, part, f"{out}/{report}.csv")
    files.remove_own(spark, staging)
    return Published(report, "current", f"{report}.csv", df.count())


def published_frame(spark: SparkSession, rows: list[Published]) -> DataFrame:
    return spark.createDataFrame(
        [(r.report, r.copy, r.name, int(r.n_rows)) for r in rows],
        "report string, copy string, name string, n_rows bigint",
    )


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A published CSV read back as text columns."""
    return spark.read.option("header", True).csv(f"{out_dir.rstrip('/')}/{name}")
