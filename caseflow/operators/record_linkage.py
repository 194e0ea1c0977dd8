"""Finding the same person in two lists despite errors, by the Fellegi-Sunter model of record linkage.

Each compared field agrees at some level. How telling a level is follows from how often it occurs by chance, counted
over random pairs, and among true pairs, estimated by expectation-maximisation over the counted patterns of
candidate pairs. No pair has to be known as true beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import strip_ws

FIELDS = ("first_name", "last_name", "dob", "sex", "zip")
LEVELS = {"first_name": 4, "last_name": 4, "dob": 4, "sex": 3, "zip": 3}
"""Levels of each field, from 0 for equal to the last for different; see ``agreement``."""


def _compared_fields(people: DataFrame) -> DataFrame:
    return people.select("id", *(strip_ws(F.col(c)).alias(c) for c in ("first_name", "last_name")), "dob", "sex", F.substring("zip", 1, 5).alias("zip"))


def _profiles(people: DataFrame, side: str) -> DataFrame:
    """People who agree in all compared fields as one row, named after the smallest id."""
    known = _compared_fields(people).dropna(subset=["first_name", "last_name", "dob"])
    return known.groupBy(*FIELDS).agg(F.min("id").alias("id")).select("id", *FIELDS).withColumnsRenamed({c: f"{side}_{c}" for c in ("id", *FIELDS)})


def _letters(name: Column) -> Column:
    return F.array_join(F.array_sort(F.split(name, "")), "")


def _name_level(field: str, other: str) -> Column:
    a, b, crossed = F.col(f"a_{field}"), F.col(f"b_{field}"), F.col(f"b_{other}")
    return F.when(a == b, 0).when((F.levenshtein(a, b, 1) >= 0) | (_letters(a) == _letters(b)), 1).when(a == crossed, 2).otherwise(3)


def agreement() -> list[Column]:
    """The level of each field of a pair.

    Names: equal, one letter or the order of letters differs, equal to the other's other name, different. Birth date:
    equal, month and day exchanged, at most ten days apart, different. Sex and ZIP: equal, one is missing, different.
    """
    a, b = F.col("a_dob"), F.col("b_dob")
    exchanged = (F.year(a) == F.year(b)) & (F.month(a) == F.dayofmonth(b)) & (F.dayofmonth(a) == F.month(b))
    dob = F.when(a == b, 0).when(exchanged, 1).when(F.abs(F.datediff(a, b)) <= 10, 2).otherwise(3)
    plain = [F.when(F.col(f"a_{c}") == F.col(f"b_{c}"), 0).when(F.col(f"a_{c}").isNull() | F.col(f"b_{c}").isNull(), 1).otherwise(2) for c in ("sex", "zip")]
    levels = [_name_level("first_name", "last_name"), _name_level("last_name", "first_name"), dob, *plain]
    return [level.alias(name) for level, name in zip(levels, FIELDS, strict=True)]


def _blocks(side: str) -> list[tuple[Column, ...]]:
    """Fields that some errors leave alone; candidates share one of these groups."""
    first, last, dob, zip_code = (F.col(f"{side}_{c}") for c in ("first_name", "last_name", "dob", "zip"))
    return [(dob, F.least(first, last), F.greatest(first, last)), (dob, F.substring(last, 1, 3)),
            (first, last, F.year(dob)), (first, last, zip_code), (dob, _letters(first))]


def _in_blocks(people: DataFrame, side: str) -> DataFrame:
    """Each person once for every block, with its place in ``_blocks`` and a hash of its fields."""
    hashed = [F.when(block[-1].isNotNull(), F.xxhash64(*block)) for block in _blocks(side)]
    return people.select("*", F.posexplode(F.array(*hashed)).alias("place", "block")).where(F.col("block").isNotNull())


def compared_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """The levels of all pairs that share a block, each pair once.

    Pairs can be many times the people, so they are compared where they meet and never shuffled: a pair that shares
    several blocks counts in the first of them.
    """
    shared = [reduce(and_, (x == y for x, y in zip(one, other, strict=True))) for one, other in zip(_blocks("a"), _blocks("b"), strict=True)]
    met_before = reduce(or_, ((F.col("place") > k) & same for k, same in enumerate(shared[:-1])))
    pairs = _in_blocks(a, "a").join(_in_blocks(b, "b"), ["place", "block"]).where(~F.coalesce(met_before, F.lit(False)))
    return pairs.select("a_id", "b_id", *agreement())


@dataclass
class LinkageModel:
    """Chance of each level among true pairs (``m``) and by chance (``u``), and the share of true pairs among all."""

    m: dict[str, np.ndarray]
    u: dict[str, np.ndarray]
    prior: float

    def odds(self, pattern: tuple[int, ...]) -> float:
        """How much likelier than not a pair with these levels is one person, before other candidates are seen."""
        ratio = self.prior / (1 - self.prior)
        for field, level in zip(FIELDS, pattern, strict=True):
            ratio *= self.m[field][level] / self.u[field][level]
        return float(ratio)


def fit_model(patterns: dict[tuple[int, ...], int], by_chance: dict[tuple[int, ...], int], people: int, rounds: int = 50) -> LinkageModel:
    """Fits the model to counts of patterns among candidate pairs and among random pairs of ``people`` each side."""
    u = {}
    for k, field in enumerate(FIELDS):
        counts = np.full(LEVELS[field], 0.5)
        for pattern, n in by_chance.items():
            counts[pattern[k]] += n
        u[field] = counts / counts.sum()
    m = {field: np.r_[0.8, np.full(n - 1, 0.2 / (n - 1))] for field, n in LEVELS.items()}
    model = LinkageModel(m, u, 1 / max(people, 2))
    for _ in range(rounds):
        found = {field: np.full(n, 0.01) for field, n in LEVELS.items()}
        for pattern, n in patterns.items():
            odds = model.odds(pattern)
            for k, field in enumerate(FIELDS):
                found[field][pattern[k]] += n * odds / (1 + odds)
        model = LinkageModel({field: counts / counts.sum() for field, counts in found.items()}, u, model.prior)
    return model


def _pattern_counts(pairs: DataFrame) -> dict[tuple[int, ...], int]:
    """Pairs by pattern: at most as many rows as there are combinations of levels."""
    return {tuple(r)[:-1]: r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}


def probabilistic_person_match(spark: SparkSession, known: DataFrame, records: DataFrame) -> DataFrame:
    """For each record the likeliest person of ``known``: record_id, matched_id and match_probability (0.5 or more).

    Both have a unique ``id``, first_name, last_name, dob, sex and zip. Records without names or birth date find
    nobody. The probability weighs a person against the record's other candidates, so where two fit equally well
    neither reaches much over 0.5. People who agree in all fields count as one, the one with the smallest id.
    """
    a, b = _profiles(known, "a"), _profiles(records, "b")
    compared = compared_pairs(a, b)
    people = a.count()
    drawn = a.withColumn("slot", F.pmod(F.xxhash64("a_id"), F.lit(max(people, 1)))).join(
        b.withColumn("slot", F.pmod(F.xxhash64("b_id", F.lit(1)), F.lit(max(people, 1)))), "slot")
    model = fit_model(_pattern_counts(compared), _pattern_counts(drawn.select(*agreement())), people)
    weights = [(*map(int, levels), model.odds(levels)) for levels in np.ndindex(*LEVELS.values())]
    odds = spark.createDataFrame(weights, ", ".join(f"{f} int" for f in FIELDS) + ", odds double")
    # Candidates that fit a record equally well are summed up first, within the task where they met.
    fits = compared.join(F.broadcast(odds), list(FIELDS)).groupBy("b_id", "odds").agg(F.min("a_id").alias("first"), F.count("*").alias("n"))
    best = fits.groupBy("b_id").agg(F.max(F.struct("odds", (-F.col("first")).alias("first"))).alias("best"), F.sum(F.col("odds") * F.col("n")).alias("all"))
    likeliest = best.select("b_id", (-F.col("best.first")).alias("matched_id"), (F.col("best.odds") / (1 + F.col("all"))).alias("match_probability"))
    named = b.join(likeliest.where(F.col("match_probability") >= 0.5), "b_id")
    own = _compared_fields(records)
    condition = reduce(and_, (own[c].eqNullSafe(named[f"b_{c}"]) for c in FIELDS))
    return own.join(named, condition).select(F.col("id").alias("record_id"), "matched_id", "match_probability")
