"""Delimited-text extracts read by header name, every column as text.

The registry and lab extracts arrive tab-separated, the vendor's as comma- or
pipe-separated text. Fields may be quoted with doubled inner quotes and may
span lines. The tab and comma readers strip surrounding spaces and tabs; the
pipe reader keeps values exactly. An empty field, or one that is exactly a
null token (``NA`` by default), becomes null.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caseflow.sources.files import file_paths

_EDGE_BLANKS = r"\A[ \t]+|[ \t]+\z"


def read_header(spark: SparkSession, path: str, sep: str) -> tuple[str, ...]:
    """The column names in a file's first line; only that line is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")], delimiter=sep), []))


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str, *,
                   trim: bool = True, null_tokens: Sequence[str] = ("NA",),
                   required: Sequence[str] = (), columns: Sequence[str] | None = None,
                   multi_line: bool = False, feed: str = "extract",
                   rename: Callable[[str], str] = str) -> DataFrame:
    """Read headered delimited files as strings by column name, and normalise nulls.

    Every file is read by its own header: files may order their columns
    differently, and a column that only some files have is null for the others.
    ``rename`` is applied to header names first. A file without a ``required``
    column fails the read. ``multi_line`` lets quoted fields hold line breaks;
    Spark then reads each file whole in one task. With ``columns`` the result
    holds those columns in that order, and others in the files are ignored.
    """
    headers: dict[tuple[str, ...], list[str]] = {}
    for path in file_paths(spark.read.text(paths if isinstance(paths, str) else list(paths))):
        headers.setdefault(read_header(spark, path, sep), []).append(path)
    parts = []
    for header, files in headers.items():
        names = [rename(name.strip()) for name in header]
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"{feed} lacks required column {missing[0]!r} (missing: {missing}) in {files[0]}")
        reader = (
            spark.read.schema(StructType([StructField(f"c{i}", StringType()) for i in range(len(names))]))
            .option("header", True)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
        kept = [(i, name) for i, name in enumerate(names) if columns is None or name in columns]
        parts.append(reader.csv(files).select(*[_value(F.col(f"c{i}"), trim, null_tokens).alias(name) for i, name in kept]))
    if not parts:
        raise ValueError(f"{feed} has no files at {paths}")
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if columns is None:
        return df
    return df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def _value(field: Column, trim: bool, null_tokens: Sequence[str]) -> Column:
    value = F.regexp_replace(field, _EDGE_BLANKS, "") if trim else field
    return F.when(~F.coalesce(value.isin("", *null_tokens), F.lit(False)), value)


def scan_tsv(spark: SparkSession, paths, **kw) -> DataFrame:
    """Tab-separated extract, values trimmed."""
    return read_delimited(spark, paths, "\t", trim=True, **kw)


def scan_csv(spark: SparkSession, paths, **kw) -> DataFrame:
    """Comma-separated extract, values trimmed."""
    return read_delimited(spark, paths, ",", trim=True, **kw)


def scan_delimited(spark: SparkSession, paths, delim: str = "|", **kw) -> DataFrame:
    """Extract with a chosen delimiter (pipe by default), values kept untrimmed."""
    return read_delimited(spark, paths, delim, trim=False, **kw)


GUESSED_TYPES = {
    "bigint": r"[+-]?(0|[1-9][0-9]*)",
    "double": r"[+-]?(0|[1-9][0-9]*)?(\.[0-9]*)?([eE][+-]?[0-9]+)?",
    "boolean": r"(?i)true|false",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}.*",
}
"""Types that a column may be guessed to have, in order of preference, and how their values are written."""


def scan_inferred(spark: SparkSession, paths, sep: str = "\t", sampling_ratio: float = 0.1,
                  null_token: str = "NA", multi_line: bool = True) -> DataFrame:
    """Delimited extract, read by column name, whose column types are guessed from a sample of its rows.

    A column gets the first of GUESSED_TYPES that fits all its values in the sample, else it stays text; so does
    one without values there. Numbers with leading zeros, such as ZIP codes, are text. A value outside the sample
    that doesn't fit becomes null, so the known feeds are read as text instead.
    """
    text = read_delimited(spark, paths, sep, null_tokens=(null_token,), multi_line=multi_line)

    def misfits(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        fits = value.rlike(rf"\A({GUESSED_TYPES[kind]})\z") & value.try_cast(kind).isNotNull()
        return F.count_if(value.isNotNull() & ~fits)

    counts = [F.struct(F.count(f"`{c}`").alias("values"), *(misfits(c, t).alias(t) for t in GUESSED_TYPES)) for c in text.columns]
    guesses = [next((t for t in GUESSED_TYPES if column["values"] and not column[t]), "string")
               for column in text.sample(sampling_ratio, seed=0).agg(*counts).first()]
    return text.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in zip(text.columns, guesses, strict=True)])


def write_delimited(df: DataFrame, path: str, sep: str, *, max_rows: int | None = None,
                    mode: str = "overwrite", ending: str = "csv") -> None:
    """Write headered delimited text: nulls as empty fields, dates as yyyy-MM-dd.

    Values are written exactly (no trimming); those holding the delimiter, a
    quote or a line break are quoted with inner quotes doubled. ``max_rows``
    bounds the data rows per file.
    """
    w = (
        df.write.mode(mode)
        .option("header", True)
        .option("extension", ending)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_rows:
        w = w.option("maxRecordsPerFile", max_rows)
    w.csv(path)


def read_export(spark: SparkSession, paths) -> DataFrame:
    """Exported files read back as text: empty fields are null, quoted empty text stays empty."""
    return (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
