"""Keeping the daily report current while registry and lab rows arrive.

``LiveReport`` keeps four tables in a folder: what counts of the current registry and the lab
facts in buckets by incident, the entries of each person in buckets by person,
and the daily totals. A batch reads and rewrites only the buckets it touches,
recounts only the people whose entries changed, and corrects the totals by the
difference. Each batch is a version of the tables; it counts once its totals,
which are written last, are complete, so a stopped batch leaves no trace and can
be applied again. Applying the same rows twice changes nothing.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseflow.operators import cleaning, ledger
from caseflow.sources import publish, staging
from caseflow.streaming import tables
from caseflow.streaming.registry import merge_newest

REPORT = "cases_by_date"


class LiveReport:
    """The daily report over a registry that is corrected and extended batch by batch.

    ``registry_schema`` is that of raw incidents. ``buckets`` must stay the same for the life of the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, registry_schema: StructType, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self._registry = ledger.held_rows(_base_rows(spark.createDataFrame([], registry_schema))).schema
        self._lock = threading.Lock()

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # ---- stored tables -------------------------------------------------------------

    def _held(self, name: str, schema: StructType, version: int, touched: Sequence[int]) -> DataFrame:
        """The rows of some buckets, as the version before ``version`` left them."""
        newest = tables.newest_buckets(self.spark, self.table(name), before=version)
        paths = [newest[b] for b in touched if b in newest]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _store_merged(self, rows: DataFrame, name: str, version: int, key: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Stores what ``merge`` makes of the rows of each key, with a single shuffle for both."""
        merged = merge(tables.place(rows, key, self.buckets)).drop("part")
        tables.write_placed(merged, self.table(name), version)
        return self.spark.read.schema(rows.schema).parquet(staging.version_path(self.table(name), version)).select(*rows.columns)

    def _touched(self, rows: DataFrame, key: str) -> list[int]:
        """The numbers of the buckets that rows fall in: at most ``buckets`` of them."""
        return [r.bucket for r in rows.select(tables.bucket_of(key, self.buckets).alias("bucket")).distinct().collect()]

    # ---- batches ---------------------------------------------------------------------

    def start(self, incidents: DataFrame, labs_clean: DataFrame, vendor_clean: DataFrame | None) -> None:
        """Begins with a base extract (which may be empty), lab reports and staged vendor tests; does nothing if begun before."""
        if staging.latest_version(self.spark, self.table("totals")):
            return
        registry = self._store_merged(ledger.held_rows(_base_rows(incidents)), "registry", 0, "IncidentID", DataFrame.distinct)
        links = self._store_merged(ledger.lab_links(labs_clean), "links", 0, "incident_id", _merged_links)
        entries = ledger.registry_entries(registry, links)
        if vendor_clean is not None:
            entries = entries.unionByName(ledger.vendor_entries(vendor_clean))
        merged = self._store_merged(entries, "entries", 0, ledger.PERSON, _merged_entries)
        staging.write_version(ledger.changed_totals(merged), self.table("totals"), 0)

    def apply(self, incidents: DataFrame | None = None, labs_clean: DataFrame | None = None) -> None:
        """Takes in registry rows and lab reports, in any order.

        A registry row with a later ``extracted_at`` replaces the incident's earlier versions, and an older one
        changes nothing. Rows without that time belong to the base extract.
        """
        with self._lock:
            spark = self.spark
            version = staging.next_version(spark, self.table("totals"))
            new_rows = spark.createDataFrame([], self._registry) if incidents is None else ledger.held_rows(incidents)
            new_links = spark.createDataFrame([], ledger.LINKS) if labs_clean is None else ledger.lab_links(labs_clean)
            ids = self._written(new_rows.select("IncidentID").union(new_links.select("incident_id")).distinct(), "incidents", version)
            touched = self._touched(ids, "IncidentID")

            # Both tables get this version even where nothing is new, which clears what a stopped batch has left there.
            held_rows = self._held("registry", self._registry, version, touched)
            merged = self._store_merged(held_rows.unionByName(new_rows) if incidents is not None else new_rows, "registry", version, "IncidentID",
                                        lambda placed: merge_newest(placed, tables.PLACED_BY))
            held_links = self._held("links", ledger.LINKS, version, touched)
            linked = self._store_merged(held_links.unionByName(new_links) if labs_clean is not None else new_links, "links", version, "incident_id", _merged_links)
            rows, links = merged if incidents is not None else held_rows, linked if labs_clean is not None else held_links

            entries = ledger.registry_entries(rows.join(ids, "IncidentID", "left_semi"),
                                              links.join(ids.select(F.col("IncidentID").alias("incident_id")), "incident_id", "left_semi"))
            if incidents is not None:
                entries = entries.unionByName(ledger.withdrawn_entries(held_rows.join(ids, "IncidentID", "left_semi")))
            new = self._written(entries, "changes", version)
            held = ledger.held_entries(self._held("entries", new.schema, version, self._touched(new, ledger.PERSON)))
            merged = self._store_merged(held.unionByName(new), "entries", version, ledger.PERSON, _merged_entries)
            recounted = merged.join(new.select(ledger.PERSON).distinct(), ledger.PERSON, "left_semi")
            self._written(ledger.revised_totals(self.totals(), ledger.changed_totals(recounted)), "totals", version)

    def _written(self, rows: DataFrame, name: str, version: int) -> DataFrame:
        return self.spark.read.schema(rows.schema).parquet(staging.write_version(rows, self.table(name), version))

    def totals(self) -> DataFrame:
        return staging.read_latest(self.spark, self.table("totals"))

    def report(self) -> DataFrame:
        """The report after the last complete batch, with the columns of the daily report."""
        return ledger.report_of(self.totals())

    def publish(self) -> None:
        """Replaces the published report, one CSV file in the same folder."""
        publish.publish_current(self.spark, self.report(), self.folder, REPORT)


def _base_rows(incidents: DataFrame) -> DataFrame:
    """Rows of the base extract, which are older than any re-extract."""
    return incidents.withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))


def _merged_links(placed: DataFrame) -> DataFrame:
    return ledger.merged_links(placed, tables.PLACED_BY)


def _merged_entries(placed: DataFrame) -> DataFrame:
    return ledger.merged_entries(placed, tables.PLACED_BY)


def _start(rows: DataFrame, live: LiveReport, apply: Callable[[DataFrame], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        apply(batch)
        live.publish()

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(sink).start()


def _read(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(source)


def start_daily_report(spark: SparkSession, live: LiveReport, registry_source: str, registry_schema: StructType,
                       labs_source: str, labs_schema: StructType, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Two streams, of new incidents and of lab reports, that both revise and publish the report.

    A later result can move a person from Negative to Positive, on another date.
    """
    incidents = _read(spark, registry_source, registry_schema, max_files_per_trigger)
    labs = _read(spark, labs_source, labs_schema, max_files_per_trigger)
    return [_start(incidents, live, lambda batch: live.apply(incidents=_base_rows(batch)), f"{checkpoint_dir}/registry", available_now),
            _start(labs, live, lambda batch: live.apply(labs_clean=cleaning.clean_labs(batch)), f"{checkpoint_dir}/labs", available_now)]


def start_registry_corrections(spark: SparkSession, live: LiveReport, source: str, schema: StructType, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """A stream of registry re-extracts that revises and publishes the report."""
    deltas = _read(spark, source, schema, max_files_per_trigger)
    return _start(deltas, live, lambda batch: live.apply(incidents=batch), checkpoint, available_now)
