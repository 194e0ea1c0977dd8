"""Staged tables handed from one job to the next, as parquet with their types.

A table is a folder of versions, of which readers take the newest complete one. A version is complete when
Spark's commit marker ``_SUCCESS`` is present, so a stop during a write leaves the version before it readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources import files

PREFIX = "v="


def version_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{PREFIX}{batch_id:012d}"


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest committed version (optionally older than batch ``before``)."""
    best = None
    for name in files.list_names(spark, table):
        if not name.startswith(PREFIX):
            continue
        k = int(name[len(PREFIX):])
        if before is not None and k >= before:
            continue
        path = f"{table.rstrip('/')}/{name}"
        if files.exists(spark, f"{path}/_SUCCESS") and (best is None or k > best[0]):
            best = (k, path)
    return best[1] if best else None


def write_version(df: DataFrame, table: str, batch_id: int) -> str:
    path = version_path(table, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(path)


def next_version(spark: SparkSession, table: str) -> int:
    """The number after that of the newest committed version."""
    newest = latest_version(spark, table)
    return 0 if newest is None else int(newest.rsplit("=", 1)[1]) + 1


def stage_write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Save ``df`` as the newest version of the table at ``path`` and return that version's folder."""
    version = version_path(path, next_version(df.sparkSession, path))
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(version)
    return version


def stage_read(spark: SparkSession, path: str) -> DataFrame:
    """Load a staged table with the column names and types it was saved with."""
    return read_latest(spark, path)
