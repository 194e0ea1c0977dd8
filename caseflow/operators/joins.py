"""Lookup joins against small reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_flag(df: DataFrame, col: str, values: DataFrame, value_col: str, flag: str) -> DataFrame:
    """Add integer ``flag``: 1 when ``df[col]`` equals some ``values[value_col]``, else 0.

    The list is made distinct and non-null first, so the left join never
    multiplies rows; a null ``col`` gets 0. No broadcast is forced: Spark
    broadcasts the list only when its size estimate (or, under adaptive
    execution, its measured size) is below ``spark.sql.autoBroadcastJoinThreshold``
    and otherwise falls back to a shuffle join, so a long list stays safe.
    """
    marker = f"__{flag}_hit"
    listed = (
        values.select(F.col(value_col).alias(marker))
        .where(F.col(marker).isNotNull())
        .distinct()
    )
    joined = df.join(listed, df[col] == listed[marker], "left")
    return joined.withColumn(flag, F.when(F.col(marker).isNotNull(), 1).otherwise(0).cast("int")).drop(marker)
