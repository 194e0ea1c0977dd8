"""Running count of cleaned lab reports by result date and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseflow.operators import cleaning
from caseflow.sources import staging


def start_lab_status_counts(spark: SparkSession, source: str, schema: StructType, out_table: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Count ``clean_labs`` rows per (result date, lab status) as report files arrive.

    The count is a streaming aggregation whose state (one row per date and
    status) lives in the checkpoint. Each micro-batch writes the complete
    table as a new version keyed by its batch id.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    labs = cleaning.clean_labs(reader.parquet(source))
    counts = labs.groupBy("elr_result_date", "lab_status").agg(F.count(F.lit(1)).alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # not coalesced: one task would then hold the state of every partition
        staging.write_version(batch.repartition(1), out_table, batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(sink).start()


def lab_status_counts(spark: SparkSession, out_table: str) -> DataFrame:
    return staging.read_latest(spark, out_table)
