"""Named queries over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import exact_duplicates, language_model, near_duplicates, packing, pages, periodic_runs, personal_data, quality, token_files
from caseflow.llm.bpe import Bpe
from caseflow.llm.spans import slices
from caseflow.session import new_work_dir


def vocabulary(name: str) -> Bpe:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return Bpe(os.path.join(os.environ["TOKENIZER_DIR"], name))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def encoded_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again and returns digests of both: a check for moved vocabularies."""
    bpe = vocabulary("word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, offsets = bpe.encode(batch.column("text"))
            own = [ids[a:b].astype("<u4") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            columns = [
                batch.column("doc_id"),
                pa.array([len(x) for x in own], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in own]),
                pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in own]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents(spark, folder).select("doc_id", "text").mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences of 2048 ids."""
    return packing.pack_documents(documents(spark, folder), vocabulary("word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and lists the personal data of every document."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text")).drop("text")
    base = personal_data.KINDS[:4]
    counts = (personal_data.count(kind, "spans").alias(f"n_{kind}") for kind in base)
    listed = personal_data.joined("spans", base)
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), personal_data.joined("spans", personal_data.KINDS).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return quality.judge(documents(spark, folder), ["doc_id"]).select("row.doc_id", "stats.*", "base_failed", "kept")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files, reads them back and returns each document's place and checksum."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_tokens(documents(spark, folder), vocabulary("byte_bpe_50k.json"), path)
    read = token_files.read_tokens(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model of nine tenths of them, chosen by a checksum of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_texts(documents(spark, folder), held_out)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document the longest run of a repeated passage, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_sort("runs", lambda a, b: F.coalesce(  # stable order: greatest length, then smallest start and period
        F.nullif(b["length"] - a["length"], F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"]).cast("int"))
    best = F.get(longest, F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def exact_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all those whose texts differ in white space only."""
    return exact_duplicates.exact_duplicates(documents(spark, folder))
