"""Working tables that the operators write between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the cluster's shared work folder: computed once, safe from lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
