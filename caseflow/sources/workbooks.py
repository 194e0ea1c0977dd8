"""Bulk ingest of spreadsheet workbooks (.xlsx), first sheet of each, as text columns.

Spark has no workbook source, so the folder is read with the ``binaryFile``
source and each workbook is decoded inside an executor task by
``mapInPandas`` (a workbook is a zip of XML parts). Work spreads over the
files; one workbook is bounded by the format's row limit. Cells are returned
as their text, unchanged; an empty or missing cell is null. Shared strings
and inline strings read alike.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of an inline or shared string item (runs included)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _items(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements of a part with a tag, each parsed only when it is asked for and dropped afterwards."""
    with z.open(part) as stream:
        for _, node in ET.iterparse(stream):
            if node.tag == f"{{{_NS['m']}}}{tag}":
                yield node
                node.clear()


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell text (None for empty or missing cells), read one by one."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = map(_text_of, _items(z, "xl/sharedStrings.xml", "si")) if "xl/sharedStrings.xml" in z.namelist() else iter(())
        shared: list[str] = []
        for row in _items(z, _first_sheet_path(z), "row"):
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(row.findall("m:c", _NS)):
                ref = c.get("r")
                col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
                kind = c.get("t")
                if kind == "inlineStr":
                    is_node = c.find("m:is", _NS)
                    value = _text_of(is_node) if is_node is not None else None
                else:
                    v = c.find("m:v", _NS)
                    value = v.text if v is not None else None
                    if kind == "s" and value is not None:
                        shared.extend(islice(strings, max(0, int(value) + 1 - len(shared))))
                        value = shared[int(value)]
                cells[col] = value if value != "" else None
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [[h for h in next(first_sheet_rows(content), []) if h is not None] for content in batch["content"]]
        yield pd.DataFrame({"path": batch["path"], "header": out})


ROWS_AT_ONCE = 10_000


def _rows_fn(columns: Sequence[str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = first_sheet_rows(content)
                index = {name: i for i, name in enumerate(next(rows, [])) if name is not None}
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    data = {c: [r[index[c]] if c in index and index[c] < len(r) else None for r in some] for c in columns}
                    yield pd.DataFrame(data, columns=list(columns), dtype=object)
    return decode


def ingest_workbooks(spark: SparkSession, folder: str | Sequence[str], columns: Sequence[str] | None = None,
                     pattern: str = "*.xlsx", required: Sequence[str] = ()) -> DataFrame:
    """One row per data row of every workbook's first sheet, columns named by its header row.

    Without ``columns`` the header rows, and no others, are read first (one short task
    per workbook; each distinct header goes back to the Spark driver once) and
    the result has the union of their names, in the order they first appear
    when the workbooks are taken by path. A workbook without a ``required``
    column fails the read.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True).load(folder if isinstance(folder, str) else list(folder)).select("path", "content")
    )
    if columns is None or required:
        heads = (
            files.mapInPandas(_headers, "path string, header array<string>")
            .groupBy("header").agg(F.min("path").alias("first_path"))
            .orderBy("first_path").collect()
        )
        seen: list[str] = []
        for row in heads:
            missing = [c for c in required if c not in row["header"]]
            if missing:
                raise ValueError(f"vendor lacks required column {missing[0]!r} (missing: {missing}) in {row['first_path']}")
            for h in row["header"]:
                if h not in seen:
                    seen.append(h)
        columns = columns or seen
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return files.select("content").mapInPandas(_rows_fn(list(columns)), schema)
