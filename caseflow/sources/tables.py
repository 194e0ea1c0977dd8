"""The feeds as Spark reads them from a folder of parquet tables.

Scans are lazy: Catalyst prunes each scan to the columns a query uses and
pushes its filters into the parquet reader, so loading every feed up front
costs nothing until an action runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import cleaning
from caseflow.sources.delimited import scan_tsv

REGISTRY_TABLE = "incidents"
LABS_TABLE = "lab_reports"
VENDOR_TABLE = "vendor_tests"
DELTAS_TABLE = "registry_deltas"
CITIES_TABLE = "county_cities"
ZIPS_TABLE = "county_zips"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Feeds:
    """Raw feeds of one reporting run."""

    registry: DataFrame
    labs: DataFrame
    vendor: DataFrame | None
    cities: DataFrame | None
    zips: DataFrame | None
    deltas: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, with_deltas: bool = False) -> "Feeds":
        """The feeds of a folder of parquet tables."""
        return cls(
            registry=read_table(spark, folder, REGISTRY_TABLE),
            labs=read_table(spark, folder, LABS_TABLE),
            vendor=read_table(spark, folder, VENDOR_TABLE),
            cities=read_table(spark, folder, CITIES_TABLE),
            zips=read_table(spark, folder, ZIPS_TABLE),
            deltas=read_table(spark, folder, DELTAS_TABLE) if with_deltas else None,
        )

    @classmethod
    def from_extracts(cls, spark: SparkSession, registry: str | Sequence[str], labs: str | Sequence[str],
                      multi_line: bool = True) -> "Feeds":
        """The registry and lab feeds from tab-separated extracts, as the source system exports them.

        Lab headers may carry spaces. Columns that a file lacks are null, but a
        missing required one fails naming the column. Without ``multi_line``, for
        extracts whose fields hold no line breaks, large files are read in parts.
        """
        incidents = scan_tsv(spark, registry, required=cleaning.REQUIRED_REGISTRY, feed="registry", multi_line=multi_line)
        reports = scan_tsv(spark, labs, required=cleaning.LAB_EXTRACT_COLUMNS, feed="labs", multi_line=multi_line,
                           rename=lambda name: cleaning.SPACED_LAB_NAMES.get(name, name))
        ids = {c: F.col(c).cast("bigint") for c in ("IncidentID", "PersonId")}
        for _, column in cleaning.REGISTRY_COLUMNS:
            if column and column not in incidents.columns:
                incidents = incidents.withColumn(column, F.lit(None).cast("string"))
        return cls(incidents.withColumns(ids), reports.withColumn("IncidentID", ids["IncidentID"]), None, None, None)
