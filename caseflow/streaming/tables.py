"""Versioned tables written by micro-batches.

Batch ``k`` writes version ``v=k`` of a table (replacing a partial attempt
of the same batch) and reads the newest complete version before ``k``. A
version is complete when Spark's commit marker ``_SUCCESS`` is present, so a
stop part-way through a write is invisible to readers and is redone when the
batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources import files
from caseflow.sources.staging import PREFIX as _PREFIX
from caseflow.sources.staging import version_path

_BUCKET = "bucket="
"""A version in buckets holds only the buckets that its batch changed."""

PLACED_BY = ("bucket", "part")
"""The columns that ``place`` adds and shuffles by."""


def bucket_of(key: str, buckets: int):
    """The bucket of a row, by a hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _bucket_versions(spark: SparkSession, table: str) -> dict[int, list[int]]:
    """The committed versions that hold each bucket, oldest first."""
    held: dict[int, list[int]] = {}
    for name in files.list_names(spark, table):
        path = f"{table.rstrip('/')}/{name}"
        if name.startswith(_PREFIX) and files.exists(spark, f"{path}/_SUCCESS"):
            for part in files.list_names(spark, path):
                if part.startswith(_BUCKET):
                    held.setdefault(int(part[len(_BUCKET):]), []).append(int(name[len(_PREFIX):]))
    return held


def newest_buckets(spark: SparkSession, table: str, before: int | None = None) -> dict[int, str]:
    """Each bucket's folder in the newest version that holds it (optionally older than batch ``before``)."""
    found = {}
    for bucket, versions in _bucket_versions(spark, table).items():
        older = [v for v in versions if before is None or v < before]
        if older:
            found[bucket] = f"{version_path(table, max(older))}/{_BUCKET}{bucket}"
    return found


def write_buckets(df: DataFrame, table: str, batch_id: int, key: str, buckets: int) -> None:
    """Write rows as version ``batch_id``, one folder for each bucket that has any."""
    write_placed(in_buckets(df, key, buckets).hint("rebalance", "bucket"), table, batch_id)


def in_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """The rows with their bucket's number in a column ``bucket``."""
    return df.withColumn("bucket", bucket_of(key, buckets))


def place(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """The rows of ``in_buckets``, shuffled once so that equal keys meet and each task writes to few buckets.

    A large bucket is dealt over several tasks, by a column ``part`` that follows from the key.
    """
    parts = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(parts)).cast("int")
    return in_buckets(df, key, buckets).withColumn("part", part).repartition(*PLACED_BY)


def write_placed(df: DataFrame, table: str, batch_id: int) -> None:
    """Write rows that have a column ``bucket`` as version ``batch_id``, as they are spread over the tasks."""
    df.write.mode("overwrite").partitionBy("bucket").parquet(version_path(table, batch_id))


def drop_superseded(spark: SparkSession, table: str, before: int, own: set[int]) -> None:
    """Remove buckets that a later version older than ``before`` replaced, where this run wrote them (``own``)."""
    for bucket, versions in _bucket_versions(spark, table).items():
        for v in sorted(v for v in versions if v < before)[:-1]:
            if v in own:
                files.remove_own(spark, f"{version_path(table, v)}/{_BUCKET}{bucket}")
