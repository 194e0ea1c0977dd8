"""The vendor's delivered files, each read by its format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources.delimited import scan_csv, scan_delimited, scan_tsv
from caseflow.sources.files import file_paths
from caseflow.sources.workbooks import ingest_workbooks

READERS = {"csv": scan_csv, "tsv": scan_tsv, "txt": scan_delimited, "psv": scan_delimited}
"""Text readers by file ending; .txt and .psv files use pipes."""


def file_ending(path: str) -> str:
    return path.removesuffix(".gz").rpartition(".")[2].lower()


def scan_vendor(spark: SparkSession, paths: str | Sequence[str], required: Sequence[str] = (),
                columns: Sequence[str] | None = None, **kw) -> DataFrame:
    """All rows of the vendor files at ``paths`` (files or folders, searched whole), as text.

    The reader is chosen by file ending: comma- and tab-separated values are
    trimmed, pipe-separated ones and workbook cells are not. A file of another
    format fails the read, and so does one without a ``required`` column.
    Other options go to the text readers.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    by_ending: dict[str, list[str]] = {}
    for path in file_paths(listed.load(paths if isinstance(paths, str) else list(paths))):
        by_ending.setdefault(file_ending(path), []).append(path)
    unknown = [files[0] for ending, files in by_ending.items() if ending not in READERS and ending != "xlsx"]
    if unknown:
        raise ValueError(f"no reader for vendor file {unknown[0]}; known endings: {sorted([*READERS, 'xlsx'])}")
    parts = [
        ingest_workbooks(spark, files, columns, required=required) if ending == "xlsx"
        else READERS[ending](spark, files, required=required, columns=columns, feed="vendor", **kw)
        for ending, files in by_ending.items()
    ]
    if not parts:
        raise ValueError(f"no vendor files at {paths}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
