"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes it and reads it again as the
next stage's documents. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import near_duplicates, packing, personal_data, quality
from caseflow.llm.queries import documents, vocabulary
from caseflow.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality rules reject.

    Null texts and those of fewer than ten words go. Repeated rows stay or go together.
    """
    return quality.judge(docs).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest doc_id.

    Of repeated rows one stays. Texts without words, null ones included, all stay.
    """
    return near_duplicates.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by the name of its kind, and counts n_chars anew. Null texts stay null."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the remaining documents in training sequences. A null text is an empty one: its end token alone."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table of the folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
