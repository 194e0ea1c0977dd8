"""Search for the documents whose spot signatures are like those of given texts.

Sets of signatures are parted by length, each part wide enough that a set can only be like sets of its own and
the two adjoining parts. Within these, two alike sets must share one of their rarest signatures, so only sets
that do are compared. No pair that reaches the similarity is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.fingerprints import signatures
from caseflow.llm.spans import slices
from caseflow.llm.tables import written


def signature_sets(docs: DataFrame) -> DataFrame:
    """doc_id, marks (the distinct signatures, ascending) and code, which is equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made, first = signatures(batch.column("text"))
            marks = pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), pa.array(made.astype("i8"))).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks], names=["doc_id", "marks"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, marks array<long>")
    return found.withColumn("code", F.sha2(F.array_join("marks", ",").cast("binary"), 256))


def rarest_marks(sets: DataFrame, least: float) -> DataFrame:
    """code, part and mark: for each set so many of its rarest signatures that an alike set must share one."""
    marks = sets.select("code", F.explode("marks").alias("mark"))
    counts = marks.groupBy("mark").agg(F.count("*").alias("n"))
    ranked = marks.join(counts, "mark").groupBy("code").agg(F.array_sort(F.collect_list(F.struct("n", "mark"))).alias("ranked"))
    size = F.size("ranked")
    enough = (size - F.ceil(size * least - 1e-9) + 1).cast("int")
    width = -math.log(least) + 1e-9
    return ranked.select("code", F.floor(F.log(size) / width).alias("part"), F.explode(F.slice("ranked", 1, enough)["mark"]).alias("mark"))


def find_similar(docs: DataFrame, asked: Column, least: float = 0.8) -> DataFrame:
    """All documents like those for which `asked` holds: query_id, doc_id and likeness, from `least` (above 0, below 1) to 1.

    Needs doc_id and text; other columns are ignored. A document is not its own match, but its copies are, and so
    are rows that repeat it under another doc_id. Texts without words, null ones included, match nothing. Repeated
    rows give one match.
    """
    chosen = docs.select("doc_id", "text", F.coalesce(asked, F.lit(False)).alias("asked"))
    queries = chosen.where("asked").select(F.col("doc_id").cast("long").alias("query_id")).distinct()
    members = written(signature_sets(chosen).where(F.size("marks") > 0).distinct(), "signatures")
    sets = members.groupBy("code").agg(F.first("marks").alias("marks"))  # equal for equal codes
    marks = written(rarest_marks(sets, least), "rarest-signatures")
    asking = members.join(queries, F.col("doc_id") == F.col("query_id")).select("query_id", "code")
    codes = asking.select("code").distinct()
    near = marks.join(codes, "code", "left_semi").select(
        F.col("code").alias("query"), "mark", F.explode(F.sequence(F.col("part") - 1, F.col("part") + 1)).alias("part"))
    pairs = near.join(marks, ["part", "mark"]).select("query", "code").distinct()
    both = pairs.join(sets.select(F.col("code").alias("query"), F.col("marks").alias("own")), "query").join(sets, "code")
    common = F.size(F.array_intersect("own", "marks"))
    alike = both.select("query", "code", (common / (F.size("own") + F.size("marks") - common)).alias("likeness")).where(F.col("likeness") >= least - 1e-12)
    found = alike.join(asking.select("query_id", F.col("code").alias("query")), "query").join(members.select("code", "doc_id"), "code")
    return found.where("query_id <> doc_id").select("query_id", "doc_id", "likeness").distinct()
