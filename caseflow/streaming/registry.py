"""Applying registry re-extracts to the current registry as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseflow.operators.versions import VERSION_COLUMNS, base_versions
from caseflow.streaming import tables


BUCKETS = 64
"""Parts of the current registry; a batch rewrites only those that its incidents fall in."""


def merge_newest(rows: DataFrame, placed_by: Sequence[str] = ()) -> DataFrame:
    """Per incident, the distinct rows of its newest version (base rows have a null time).

    A row older than the version held for its incident never replaces it,
    so the merge is the same whatever order the rows arrive in, and merging
    the same rows twice changes nothing. Rows that are shuffled by columns
    ``placed_by``, which follow from the incident, are not shuffled again and keep them.
    """
    newest = F.max("extracted_at").over(Window.partitionBy(*placed_by, "IncidentID"))
    return rows.withColumn("__newest", newest).where(F.col("extracted_at").eqNullSafe(F.col("__newest"))).drop("__newest").distinct()


def merge_batch(batch: DataFrame, batch_id: int, table: str, incidents: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge one batch of re-extract rows into the registry table, as version ``batch_id``.

    The version holds the buckets that the batch touches, merged with what
    earlier versions have for them; the first version holds the whole base
    extract too. Merging a batch again replaces its version with the same rows.
    """
    spark = batch.sparkSession
    rows = batch.select(*VERSION_COLUMNS)
    held = tables.newest_buckets(spark, table, before=batch_id)
    if held:
        touched = [r.bucket for r in rows.select(tables.bucket_of("IncidentID", buckets).alias("bucket")).distinct().collect()]
        current = _read(spark, [held[b] for b in touched if b in held], incidents)
    else:
        current = base_versions(incidents)
    placed = tables.in_buckets(current.select(*VERSION_COLUMNS).unionByName(rows), "IncidentID", buckets)
    tables.write_placed(merge_newest(placed.repartition("bucket"), ["bucket"]), table, batch_id)


def start_registry_upsert(spark: SparkSession, incidents: DataFrame, source: str, schema: StructType,
                          table: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge each micro-batch of re-extract rows into the current registry table.

    ``buckets`` must stay the same for the life of the table. Folders that
    this run wrote are removed once two later batches have gone by without
    needing them, so that readers of the version before can finish.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deltas = reader.parquet(source).select(*VERSION_COLUMNS)
    own: set[int] = set()

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.drop_superseded(spark, table, batch_id - 1, own)
        merge_batch(batch, batch_id, table, incidents, buckets)
        own.add(batch_id)

    writer = deltas.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(sink).start()


def _read(spark: SparkSession, paths: list[str], incidents: DataFrame) -> DataFrame:
    schema = base_versions(incidents).schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_registry(spark: SparkSession, table: str, incidents: DataFrame) -> DataFrame:
    """The current registry: the newest committed rows of every bucket, or the base extract if none yet."""
    held = tables.newest_buckets(spark, table)
    return _read(spark, list(held.values()), incidents) if held else base_versions(incidents)
