"""Quality verdicts: fixed rules, then outliers among documents of the same language and source.

Each document becomes a short vector of transformed statistics. For every language and source the centre
and covariance are those of the minimum-covariance-determinant subset, found by concentration steps: take
the documents nearest to the present estimate, estimate again from them alone. A document far from its
group's centre in Mahalanobis distance is rejected. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.statistics import statistics
from caseflow.llm.tables import written

LEAST_SPREAD = (1.0, 0.2, 0.25)
"""Standard deviation that each dimension has at least. Small or uniform groups would else reject at random."""

SUBSET = 0.75
"""Share of a group's documents that its estimates come from."""

STEPS = 3
MEDIAN_DISTANCE = 2.366
"""Median of the chi-square distribution with three degrees of freedom."""

FARTHEST = 45.0
"""Squared distance beyond which a document is rejected; a normal one exceeds it once in a thousand million."""

PRIOR_WORDS = 50


def vector(s: Column) -> list[Column]:
    """Log of the length, mean word length and log of the symbols per hundred words.

    The last two are smoothed by some typical words, so that short texts are not judged by chance.
    """
    words = s["n_words"] + PRIOR_WORDS
    return [F.log1p(s["n_words"]), (s["word_chars"] + 5 * PRIOR_WORDS) / words, F.log1p(100 * s["n_symbols"] / words)]


def estimate(rows: DataFrame) -> DataFrame:
    """Centre m0.. and lower Cholesky factor l00, l10.. of each group's covariance."""
    n = len(LEAST_SPREAD)
    groups = rows.groupBy("lang", "source").agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(n)),
        *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)),
    )
    for i in range(n):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", value)
    return groups.drop(*(f"c{i}{j}" for i in range(n) for j in range(i + 1)))


def join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds the columns that `groups` has for the language and source of each row; nulls equal each other."""
    own = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(own, same, "left").drop("_lang", "_source")


def with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds the group's columns and `distance`, the squared Mahalanobis distance to its centre."""
    parts: list[Column] = []
    for i in range(len(LEAST_SPREAD)):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k, part in enumerate(parts):
            rest -= F.col(f"l{i}{k}") * part
        parts.append(rest / F.col(f"l{i}{i}"))
    return join_groups(rows, groups).withColumn("distance", reduce(lambda a, p: a + p * p, parts, F.lit(0.0)))


def share(rows: DataFrame, part: float, name: str) -> DataFrame:
    """The distance within which this part of each group lies."""
    return rows.groupBy("lang", "source").agg(F.percentile_approx("distance", part, 1000).alias(name))


def judge(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Rows of `row` (the columns named by `carry`, or all), `stats`, `base_failed` and `kept`.

    Needs text, lang and source; a null language or source is a group of its own. The fixed rules reject texts of
    fewer than ten words, so null and empty ones too, and texts of which over a fifth lies in repeated windows of
    five words. The estimates come from the documents that pass those. Repeated rows get equal verdicts.
    """
    measured = docs.select(F.struct(*(carry or docs.columns)).alias("row"), "lang", "source", statistics(F.col("text")).alias("stats"))
    s = F.col("stats")
    failed = (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])
    table = written(measured, "statistics").withColumn("base_failed", failed)
    rows = table.withColumns({f"x{i}": x for i, x in enumerate(vector(s))})
    fit = rows.where(~F.col("base_failed")).select("lang", "source", *(f"x{i}" for i in range(len(LEAST_SPREAD))))
    middle = fit.groupBy("lang", "source").agg(*(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(len(LEAST_SPREAD))))
    groups = middle.withColumns({f"l{i}{j}": F.lit(LEAST_SPREAD[i] if i == j else 0.0) for i in range(len(LEAST_SPREAD)) for j in range(i + 1)})
    for _ in range(STEPS):
        near = with_distance(fit, groups)
        subset = join_groups(near, share(near, SUBSET, "limit")).where("distance <= limit")
        groups = written(estimate(subset), "estimates")
    groups = written(join_groups(groups, share(with_distance(fit, groups), 0.5, "median")), "estimates")  # of known size
    farthest = FARTHEST * F.greatest(F.col("median") / MEDIAN_DISTANCE, F.lit(1.0))
    regular = F.coalesce(F.col("distance") <= farthest, F.lit(True))
    return with_distance(rows, groups).select("row", "stats", "base_failed", (~F.col("base_failed") & regular).alias("kept"))
