"""Staging vendor test files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseflow.operators import cleaning


def start_vendor_staging(spark: SparkSession, source: str, schema: StructType, cities: DataFrame,
                         zips: DataFrame, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Flag each micro-batch and append it to the staged and review tables.

    Each batch's rows go to ``batch=<id>`` folders of both tables (replaced if
    the batch is replayed), so the tables hold every row exactly once.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    vendor = reader.parquet(source)
    cols = list(cleaning.VENDOR_COLUMNS)
    out = out_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        flagged = cleaning.vendor_with_flags(batch, cities, zips).persist()
        flagged.where(F.col("check_me") == 0).select(*cols).write.mode("overwrite").parquet(
            f"{out}/staged/batch={batch_id}")
        flagged.where(F.col("check_me") == 1).select(*cols).write.mode("overwrite").parquet(
            f"{out}/review/batch={batch_id}")
        flagged.unpersist()

    writer = vendor.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(sink).start()


def staged_rows(spark: SparkSession, out_dir: str, which: str = "staged") -> DataFrame:
    """Rows staged so far (``staged`` residents or ``review`` addresses)."""
    df = spark.read.parquet(f"{out_dir.rstrip('/')}/{which}")
    return df.select(*cleaning.VENDOR_COLUMNS)
