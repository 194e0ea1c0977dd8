"""Person resolution: one final status and one chosen record per person.

Both are one aggregation over the person key. The chosen record is the
minimum of an ordering struct (status priority, collection date with nulls
last, source, record id, result date with nulls last, then any payload), so
Spark combines it map-side like any other minimum: a person key holding a
large share of all rows is reduced inside each task before the shuffle, and
no task ever holds a whole person's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.operators.linking import PERSON_KEY, SOURCE_REGISTRY

CHOSEN_COLUMNS = ("final_stat", "source", "record_id", "lab_collection_date", "lab_result_date")


def status_rank(status: Column) -> Column:
    """Priority of a case status in resolution; null for statuses that never resolve."""
    return (
        F.when(status == C.POSITIVE, 0)
        .when(status == C.NEGATIVE, 1)
        .when(status == C.UNKNOWN, 2)
    )


def _nulls_last(col: str) -> list[Column]:
    return [F.col(col).isNull().alias(f"{col}_missing"), F.col(col).alias(col)]


def choice_struct(payload: Sequence[str] = ()) -> Column:
    """Ordering struct whose minimum is the person's chosen record."""
    rank = status_rank(F.col("case_status"))
    fields = [
        rank.alias("rank"),
        *_nulls_last("lab_collection_date"),
        F.when(F.col("source") == SOURCE_REGISTRY, 0).otherwise(1).alias("source_rank"),
        F.col("record_id").alias("record_id"),
        *_nulls_last("lab_result_date"),
    ]
    for c in payload:
        fields.extend(_nulls_last(c))
    fields += [F.col("case_status").alias("final_stat"), F.col("source").alias("source")]
    return F.when(rank.isNotNull(), F.struct(*fields))


def final_stat_expr() -> Column:
    return (
        F.when(F.col("positive") >= 1, C.POSITIVE)
        .when(F.col("negative") >= 1, C.NEGATIVE)
        .otherwise(C.UNKNOWN)
    )


def person_status(records: DataFrame, key: Sequence[str] = PERSON_KEY, *more: Column) -> DataFrame:
    """One row per person: status counts, any further aggregates, and final status."""
    resolved = records.groupBy(*key).agg(
        F.count_if(F.col("case_status") == C.NEGATIVE).alias("negative"),
        F.count_if(F.col("case_status") == C.POSITIVE).alias("positive"),
        F.count_if(F.col("case_status") == C.UNKNOWN).alias("unknown"),
        *more,
    )
    return resolved.withColumn("final_stat", final_stat_expr())


def chosen_records(records: DataFrame, key: Sequence[str] = PERSON_KEY,
                   payload: Sequence[str] = ()) -> DataFrame:
    """One row per person that has a Positive, Negative or Unknown record: the chosen one."""
    resolved = records.groupBy(*key).agg(F.min(choice_struct(payload)).alias("chosen"))
    resolved = resolved.where(F.col("chosen").isNotNull())
    return resolved.select(
        *key,
        *[F.col(f"chosen.{c}").alias(c) for c in CHOSEN_COLUMNS],
        *[F.col(f"chosen.{c}").alias(c) for c in payload],
    )


def one_record_per_person(records: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Each person's earliest record carrying their final status."""
    return chosen_records(records, key)


def reportable_persons(persons: DataFrame) -> DataFrame:
    """Chosen records that have a collection date; the people the reports count."""
    return persons.where(F.col("lab_collection_date").isNotNull())
