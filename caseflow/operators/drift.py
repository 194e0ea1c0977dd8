"""Columns of the registry re-extracts whose make-up changes from one month to the next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import parse_mdy_slash
from caseflow.functions.gamma import gamma_below

LEAST_EXPECTED = 5
TIME = "extracted_at"


def _value(column: str):
    """What is compared: the value, or for dates whether they are missing, readable or not."""
    if column == "DOB" or column.startswith("Dt"):
        return F.when(F.col(column).isNotNull(), F.when(parse_mdy_slash(F.col(column)).isNotNull(), "readable").otherwise("unreadable"))
    return F.col(column).cast("string")


def extract_drift(deltas: DataFrame, level: float = 0.05) -> DataFrame:
    """Pearson's chi-square test of every column between each month of re-extracts and the month before it.

    Repeated rows count once. A missing value is a value. Values expected under five times in either month are pooled,
    and left out if still too few. ``p_adjusted`` is Holm's correction over all tests, and ``drifted`` tells whether it is
    under ``level``. Rows are counted by month, column and value before months are compared.
    """
    columns = [c for c in deltas.columns if c != TIME]
    month = F.trunc(F.col(TIME).cast("date"), "month")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _value(c).alias("value")) for c in columns])).alias("cell")
    counts = deltas.distinct().select(month.alias("month"), cells).groupBy("month", "cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    by_month = Window.orderBy("month")
    rows = deltas.distinct().groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    months = rows.select("month", "rows", F.lead("month").over(by_month).alias("next"), F.lag("rows").over(by_month).alias("rows_before"))

    sides = F.explode(F.array(F.struct(F.col("month").alias("month"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                              F.struct(F.col("next").alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))).alias("s")
    pairs = counts.join(months.select("month", "next"), "month").select("column_name", "value", sides).groupBy("s.month", "column_name", "value").agg(
        F.sum("s.now").alias("now"), F.sum("s.before").alias("before"))
    share = F.col("rows") / (F.col("rows") + F.col("rows_before"))
    compared = pairs.join(months.where("rows_before IS NOT NULL").select("month", share.alias("share")), "month")

    def cell(now, before):
        both = now + before
        expected = both * F.col("share"), both * (1 - F.col("share"))
        return F.least(*expected) >= LEAST_EXPECTED, F.pow(now - expected[0], 2) / expected[0] + F.pow(before - expected[1], 2) / expected[1]

    enough, term = cell(F.col("now"), F.col("before"))
    summed = compared.groupBy("month", "column_name", "share").agg(
        F.sum(F.when(enough, term).otherwise(0.0)).alias("own"), F.count_if(enough).alias("values"),
        F.sum(F.when(~enough, F.col("now")).otherwise(0)).alias("few_now"), F.sum(F.when(~enough, F.col("before")).otherwise(0)).alias("few_before"))
    pooled, more = cell(F.col("few_now"), F.col("few_before"))
    tested = summed.select("month", "column_name", (F.col("own") + F.when(pooled, more).otherwise(0.0)).alias("statistic"), (F.col("values") + pooled.cast("int")).alias("values"))
    tested = tested.withColumn("statistic", F.when(F.col("values") >= 2, F.col("statistic")).otherwise(0.0))

    def tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, values = (batch.column(k).to_numpy().astype(float) for k in (2, 3))
            p = np.where(values >= 2, 1 - gamma_below(np.maximum(values - 1, 1) / 2, x / 2), 1.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.where(p < 1e-9, 0.0, p))], names=["month", "column_name", "statistic", "p_value"])

    found = tested.mapInArrow(tail, "month date, column_name string, statistic double, p_value double")
    by_p = Window.orderBy("p_value", "month", "column_name")  # a row for each month and column
    step = F.col("p_value") * (F.count(F.lit(1)).over(Window.partitionBy()) - F.row_number().over(by_p) + 1)
    adjusted = found.withColumn("step", step).withColumn(
        "p_adjusted", F.least(F.lit(1.0), F.max("step").over(by_p.rowsBetween(Window.unboundedPreceding, 0)))).drop("step")
    return adjusted.withColumn("drifted", F.col("p_adjusted") < level)
