"""How an epidemic spreads, estimated from the daily counts of positive people.

All estimates read one row per day. They leave out days after the extract's own,
which only mistyped dates have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.gamma import gamma_quantile


def delay_weights(power: float, rate: float, longest: int) -> np.ndarray:
    """Weights of 1 to ``longest`` days proportional to days^power * exp(-rate * days), summing to 1."""
    days = np.arange(1, longest + 1)
    weights = days**power * np.exp(-rate * days)
    return weights / weights.sum()


SERIAL_INTERVAL = delay_weights(2, 0.6, 20)
"""Chance that an infection is passed on after 1 to 20 days."""

INFECTION_TO_TEST = delay_weights(3, 0.5, 30)
"""Chance that a test follows an infection after 1 to 30 days."""

WINDOW = 7
PRIOR_SHAPE, PRIOR_RATE, LEAST_CASES = 1.0, 0.2, 12


def positive_days(daily: DataFrame, until: Column) -> DataFrame:
    """``day`` and its positive people ``n``, for days with any up to ``until``."""
    return daily.where((F.col("lab_collection_date") <= until) & (F.col("positive_per_day") > 0)).select(
        F.col("lab_collection_date").alias("day"), F.col("positive_per_day").alias("n"))


def reproduction_number(daily: DataFrame, until: Column) -> DataFrame:
    """How many people one infected person infects, with a 95% range, over the seven days ending with each day.

    New positives are compared with the pressure from earlier ones: their number weighted by the chance that an
    infection is passed on after so many days. With a gamma prior the number follows a gamma distribution. Each day
    adds its people to all the windows that they count in, so days without positives need no rows. Days with fewer
    than 12 cases in their window have no row.
    """
    reach = WINDOW + len(SERIAL_INTERVAL)
    effect = np.convolve(np.concatenate([[0.0], SERIAL_INTERVAL]), np.ones(WINDOW))[:reach]
    later = F.explode(F.array(*[F.struct(F.lit(k).alias("after"), F.lit(int(k < WINDOW)).alias("counts"), F.lit(float(w)).alias("weight"))
                                for k, w in enumerate(effect)]))
    spread = positive_days(daily, until).select("day", "n", later.alias("to"))
    windows = spread.groupBy(F.date_add("day", F.col("to.after")).alias("day")).agg(
        F.sum(F.col("n") * F.col("to.counts")).cast("bigint").alias("cases"), F.sum(F.col("n") * F.col("to.weight")).alias("pressure"))

    def posterior(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape = PRIOR_SHAPE + batch.column("cases").to_numpy().astype(float)
            rate = PRIOR_RATE + batch.column("pressure").to_numpy()
            numbers = (shape, gamma_quantile(shape, 0.025), gamma_quantile(shape, 0.975))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(x / rate) for x in numbers)], names=["day", "cases", "r_mean", "r_low", "r_high"])

    counted = windows.where((F.col("cases") >= LEAST_CASES) & (F.col("pressure") > 0) & (F.col("day") <= until))
    return counted.mapInArrow(posterior, "day date, cases bigint, r_mean double, r_low double, r_high double")


def infection_date_estimate(daily: DataFrame, until: Column, steps: int = 20) -> DataFrame:
    """On which days the people counted positive were infected, by Richardson-Lucy deconvolution.

    Starts from a level curve and corrects it ``steps`` times by how the tests it would lead to compare with those
    counted. Stopping early keeps the curve smooth. The estimate adds up to the people counted. One task holds the
    series, which has a number for each calendar day however many people there are.
    """
    q = INFECTION_TO_TEST
    reach = len(q)

    def deconvolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches if len(batch)]
        if not columns:
            return
        day, n, until_day = map(np.concatenate, zip(*columns, strict=True))
        first, last = int(day.min()), int(until_day[0])
        tested = np.zeros(last - first + 1)
        tested[day - first] = n
        # Infection days start `reach` days before the first test, so infection i leads to tests i + 1 - reach to i.
        seen = np.correlate(np.pad(np.ones_like(tested), (reach, reach)), q)[1:-1]
        infected = np.ones_like(seen)
        for _ in range(steps):
            expected = np.convolve(infected, q)[reach - 1 : reach - 1 + len(tested)]
            ratio = np.divide(tested, expected, out=np.zeros_like(tested), where=tested > 0)
            infected *= np.correlate(np.pad(ratio, (reach, reach)), q)[1:-1] / seen
        result = infected * seen
        result[result < 1e-9] = 0.0
        dates = pa.array(np.arange(first - reach, first - reach + len(result), dtype=np.int32)).cast(pa.date32())
        yield pa.RecordBatch.from_arrays([dates, pa.array(result)], names=["infection_date", "infected"])

    series = positive_days(daily, until).select(F.unix_date("day").alias("day"), "n", F.unix_date(until).alias("until"))
    return series.repartition(1).mapInArrow(deconvolve, "infection_date date, infected double")
