"""Areas and periods with more cases than chance explains, by a scan over ZIP prefixes and runs of days.

Neither the size of an area nor the length of a period is chosen beforehand. What chance can do is found by dealing
the cases' dates anew among them many times and scanning again, so searching everywhere is paid for in the p-value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import config as C

LONGEST = 28
PREFIXES = range(1, 6)


def area_cases(reportable_zip: DataFrame, until) -> DataFrame:
    """Positive people per five-digit ZIP and day up to ``until``, as zip5, day (a number) and n."""
    zip5 = F.substring("zip", 1, 5)
    cases = reportable_zip.where((F.col("final_stat") == C.POSITIVE) & zip5.rlike(r"\A[0-9]{5}\z") & (F.col("lab_collection_date") <= until))
    return cases.groupBy(zip5.alias("zip5"), F.unix_date("lab_collection_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def _scores(c: np.ndarray, e: np.ndarray, total: int) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(c < total, (total - c) * np.log((total - c) / (total - e)), 0.0)
        return np.where(c > e, c * np.log(c / e) + rest, 0.0)


def highest_score(table: np.ndarray, areas: list[np.ndarray], days: np.ndarray) -> float:
    """The best score of any area and period; ``table`` has cases by ZIP and day, ``areas`` the ZIPs' area numbers by prefix length."""
    total, per_day = int(table.sum()), np.concatenate([[0], np.cumsum(table.sum(axis=0))])
    best = 0.0
    for numbers in areas:
        grouped = np.zeros((numbers.max() + 1, table.shape[1] + 1))
        np.add.at(grouped[:, 1:], numbers, table)
        summed = np.cumsum(grouped, axis=1)
        for span in range(1, min(LONGEST, len(days)) + 1):
            fits = np.flatnonzero(days[span - 1 :] - days[: len(days) - span + 1] < LONGEST)
            if len(fits):
                c = summed[:, fits + span] - summed[:, fits]
                e = summed[:, -1:] * (per_day[fits + span] - per_day[fits]) / total
                best = max(best, float(_scores(c, e, total).max()))
    return best


def zip_outbreak_scan(cases: DataFrame, repeats: int = 2000, seed: int = 1) -> DataFrame:
    """The highest-scoring period of every area: all prefixes of the ZIPs of ``cases``, which are those of ``area_cases``.

    ``expected`` is what the area would have if its share of cases were the same in all periods, and ``score`` the
    log likelihood ratio. ``p_value`` is the chance that dates dealt at random give any area and period such a score,
    from ``repeats`` deals that Spark spreads over its tasks. A deal needs only the totals of each ZIP and each day,
    at most as many numbers as there are ZIP codes and calendar days.
    """
    spark = cases.sparkSession
    in_order = Window.orderBy("day")
    daily = cases.groupBy("day").agg(F.sum("n").alias("all")).select(
        "day", F.sum("all").over(in_order).alias("upto"), "all", F.coalesce(F.lag("day").over(in_order) + 1, F.lit(-(2**31))).alias("free_from"))
    total = cases.select(F.sum("n")).scalar()
    prefix = F.explode(F.array(*[F.substring("zip5", 1, k) for k in PREFIXES])).alias("zip_prefix")
    by_area = cases.select(prefix, "day", "n").groupBy("zip_prefix", "day").agg(F.sum("n").alias("n")).join(daily, "day")
    own = Window.partitionBy("zip_prefix").orderBy("day")
    start = F.struct("day", "free_from", (F.col("own_upto") - F.col("n")).alias("own_before"), (F.col("upto") - F.col("all")).alias("before"))
    summed = by_area.withColumn("own_upto", F.sum("n").over(own))
    # A best period starts and ends with a case of the area; of equal ones the earliest also has the days without any case before it.
    periods = summed.withColumn("starts", F.collect_list(start).over(own.rangeBetween(1 - LONGEST, 0))).withColumn("start", F.explode("starts")).join(
        by_area.groupBy("zip_prefix").agg(F.sum("n").alias("area")), "zip_prefix")
    c = F.col("own_upto") - F.col("start.own_before")
    counted = periods.select(
        "zip_prefix", F.greatest("start.free_from", F.col("day") - (LONGEST - 1)).alias("first"), F.col("day").alias("last"), c.alias("cases"),
        (F.col("area") * (F.col("upto") - F.col("start.before")) / total).alias("expected"), total.alias("total"))
    rest = F.when(F.col("cases") < F.col("total"), (F.col("total") - F.col("cases")) * F.ln((F.col("total") - F.col("cases")) / (F.col("total") - F.col("expected")))).otherwise(0.0)
    score = F.when(F.col("cases") > F.col("expected"), F.col("cases") * F.ln(F.col("cases") / F.col("expected")) + rest).otherwise(0.0)
    scored = counted.withColumn("score", score).where("score > 0")
    ranked = F.struct(F.round("score", 9).alias("rounded"), (-F.col("first")).alias("first"), (-F.col("last")).alias("last"), "cases", "expected", "score")
    best = scored.groupBy("zip_prefix").agg(F.max(ranked).alias("b"))

    zips = sorted(tuple(r) for r in cases.groupBy("zip5").agg(F.sum("n")).collect())
    days = sorted(tuple(r) for r in daily.select("day", "all").collect())
    chance = spark.range(repeats).repartition(min(repeats, 64)).mapInArrow(_deals(zips, days, seed), "highest double")
    tested = best.withColumn("by_chance", chance.agg(F.collect_list("highest")).scalar())
    p_value = (1 + F.size(F.filter("by_chance", lambda h: h >= F.col("b.score") - 1e-9))) / (repeats + 1)
    return tested.select(
        "zip_prefix", F.date_from_unix_date(-F.col("b.first")).alias("start_date"), F.date_from_unix_date(-F.col("b.last")).alias("end_date"),
        "b.cases", "b.expected", "b.score", p_value.alias("p_value"))


def _deals(zips: list[tuple[str, int]], days: list[tuple[int, int]], seed: int):
    """A function for Spark's tasks that deals the dates anew for each row and returns the highest score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        areas = [np.unique([z[:k] for z, _ in zips], return_inverse=True)[1] for k in PREFIXES] if zips else []
        day, per_day = (np.array(c) for c in zip(*days, strict=True)) if days else ((), ())
        for batch in batches:
            found = []
            for number in batch.column(0).to_pylist() if zips else ():
                rng, left = np.random.default_rng([seed, number]), per_day.copy()
                table = np.zeros((len(zips), len(day)), np.int64)
                for row, (_, n) in enumerate(zips):
                    table[row] = rng.multivariate_hypergeometric(left, n, method="marginals")
                    left -= table[row]
                found.append(highest_score(table, areas, day))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64())], names=["highest"])

    return run
