"""Published reports: daily counts with running totals, turnaround and their breakdowns.

Each report aggregates the reportable people first (partial aggregation
map-side, one shuffle on the report's grouping key) and only then applies a
window. The windows therefore run over one row per date (per group), a few
hundred rows a year, never over person-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import ratio_half_even, week_start

DAILY_COLUMNS = (
    "lab_collection_date",
    "negative_per_day",
    "positive_per_day",
    "unknown_per_day",
    "all_test_per_day",
    "pct_pos_per_day",
)
CUMULATIVE_COLUMNS = (
    "negative_cum_sum",
    "positive_cum_sum",
    "unknown_cum_sum",
    "all_test_cum_sum",
    "pct_pos_cum_sum",
)
CASES_BY_DATE_COLUMNS = DAILY_COLUMNS + CUMULATIVE_COLUMNS
TURNAROUND_COLUMNS = ("min_tt_result", "mean_tt_result", "median_tt_result", "max_tt_result", "count")


def _status_counts(prefix: str = "", suffix: str = ""):
    stat = F.col("final_stat")
    return [
        F.count_if(stat == C.NEGATIVE).alias(f"{prefix}negative{suffix}"),
        F.count_if(stat == C.POSITIVE).alias(f"{prefix}positive{suffix}"),
        F.count_if(stat == C.UNKNOWN).alias(f"{prefix}unknown{suffix}"),
    ]


def status_table(reportable: DataFrame, by: Sequence[str]) -> DataFrame:
    """People per group and final status, with ``total`` and ``pct_pos``."""
    counts = reportable.groupBy(*by).agg(*_status_counts())
    total = F.col("negative") + F.col("positive") + F.col("unknown")
    return counts.withColumn("total", total).withColumn(
        "pct_pos", ratio_half_even(F.col("positive"), F.col("total"))
    )


def daily_counts(reportable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """People per collection date (and group) by final status, total and positivity."""
    counts = reportable.groupBy(*by, "lab_collection_date").agg(*_status_counts(suffix="_per_day"))
    total = F.col("negative_per_day") + F.col("positive_per_day") + F.col("unknown_per_day")
    counts = counts.withColumn("all_test_per_day", total)
    counts = counts.withColumn(
        "pct_pos_per_day", ratio_half_even(F.col("positive_per_day"), F.col("all_test_per_day"))
    )
    return counts.select(*by, *DAILY_COLUMNS)


def add_running_totals(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Running totals in date order (restarting per group) and cumulative positivity."""
    w = Window.partitionBy(*by).orderBy("lab_collection_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = daily.withColumns({
        "negative_cum_sum": F.sum("negative_per_day").over(w),
        "positive_cum_sum": F.sum("positive_per_day").over(w),
        "unknown_cum_sum": F.sum("unknown_per_day").over(w),
        "all_test_cum_sum": F.sum("all_test_per_day").over(w),
    })
    out = out.withColumn(
        "pct_pos_cum_sum", ratio_half_even(F.col("positive_cum_sum"), F.col("all_test_cum_sum"))
    )
    return out.select(*by, *CASES_BY_DATE_COLUMNS)


def cases_by_date(reportable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily counts with running totals and cumulative positivity."""
    return add_running_totals(daily_counts(reportable, by), by)


def complete_days(cases: DataFrame) -> DataFrame:
    """The daily report without its latest date (running totals unchanged)."""
    latest = F.max("lab_collection_date").over(Window.partitionBy())
    return (
        cases.withColumn("__latest", latest)
        .where(F.col("lab_collection_date") < F.col("__latest"))
        .drop("__latest")
    )


def turnaround_days(reportable: DataFrame) -> DataFrame:
    """Reportable people with a result date and a non-negative turnaround, as ``tt``."""
    tt = F.datediff("lab_result_date", "lab_collection_date")
    return reportable.where(F.col("lab_result_date").isNotNull()).withColumn("tt", tt).where(F.col("tt") >= 0)


def _tt_aggs():
    return [
        F.min("tt").alias("min_tt_result"),
        F.avg("tt").cast("double").alias("mean_tt_result"),
        F.median("tt").cast("double").alias("median_tt_result"),
        F.max("tt").alias("max_tt_result"),
        F.count("tt").alias("count"),
    ]


def turnaround_stats(reportable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Min, mean, exact median, max and count of collection-to-result days.

    The exact median keeps a value-to-count map per group, which Spark merges
    map-side; turnaround days take few distinct values, so the map is small.
    """
    tt = turnaround_days(reportable)
    if by:
        return tt.groupBy(*by).agg(*_tt_aggs())
    return tt.agg(*_tt_aggs())


def weekly_case_counts(reportable: DataFrame) -> DataFrame:
    """People per collection week (starting Monday) and final status, with positivity."""
    weeks = reportable.withColumn("week_start", week_start(F.col("lab_collection_date")))
    return status_table(weeks, ["week_start"]).select(
        "week_start", "negative", "positive", "unknown", "total", "pct_pos"
    )


def turnaround_by_week(reportable: DataFrame) -> DataFrame:
    weeks = reportable.withColumn("week_start", week_start(F.col("lab_collection_date")))
    return turnaround_stats(weeks, ["week_start"]).select("week_start", *TURNAROUND_COLUMNS)


def daily_counts_dense(reportable: DataFrame) -> DataFrame:
    """The daily report on a gap-free calendar from the first to the last collection date.

    Each date present in the report expands into itself plus the empty days
    up to the next present date (``lead`` over the small daily table, then
    ``sequence`` and ``explode``). The empty days carry zero counts and the
    running totals of the day before, so no window ever runs over the
    calendar, which can span centuries when a source holds far-off dates.
    """
    cases = cases_by_date(reportable)
    nxt = F.lead("lab_collection_date").over(Window.orderBy("lab_collection_date"))
    spans = cases.withColumn("__next", nxt)
    gap_end = F.date_sub(F.col("__next"), 1)
    gaps = spans.where(F.col("__next").isNotNull() & (F.datediff("__next", "lab_collection_date") > 1)).select(
        F.explode(F.sequence(F.date_add("lab_collection_date", 1), gap_end, F.expr("interval 1 day")))
        .alias("lab_collection_date"),
        *[F.lit(0).cast("bigint").alias(c) for c in
          ("negative_per_day", "positive_per_day", "unknown_per_day", "all_test_per_day")],
        F.lit(None).cast("double").alias("pct_pos_per_day"),
        *CUMULATIVE_COLUMNS,
    )
    return cases.unionByName(gaps)


def rolling_7day_positivity(reportable: DataFrame) -> DataFrame:
    """Seven-day rolling positivity for every day between the first and last collection date.

    Each present date adds its counts to the seven days it covers; these
    contributions are summed per day and joined to the gap-free calendar.
    """
    daily = daily_counts(reportable)
    spread = daily.select(
        F.explode(F.sequence("lab_collection_date", F.date_add("lab_collection_date", 6),
                             F.expr("interval 1 day"))).alias("lab_collection_date"),
        "positive_per_day", "all_test_per_day",
    )
    sums = spread.groupBy("lab_collection_date").agg(
        F.sum("positive_per_day").alias("positive_7d"), F.sum("all_test_per_day").alias("all_test_7d")
    )
    calendar = daily_counts_dense(reportable).select("lab_collection_date")
    out = calendar.join(sums, "lab_collection_date", "left").select(
        "lab_collection_date",
        F.coalesce("positive_7d", F.lit(0)).cast("bigint").alias("positive_7d"),
        F.coalesce("all_test_7d", F.lit(0)).cast("bigint").alias("all_test_7d"),
    )
    return out.withColumn("pct_pos_7d", ratio_half_even(F.col("positive_7d"), F.col("all_test_7d")))

def cases_by_zip(reportable_zip: DataFrame) -> DataFrame:
    """People per five-character ZIP prefix and final status (``zip`` of the chosen record)."""
    with_zip = reportable_zip.withColumn("zip5", F.substring("zip", 1, 5))
    return status_table(with_zip, ["zip5"]).select("zip5", "negative", "positive", "unknown", "total", "pct_pos")


AGE_BANDS = ((0, 17, "0-17"), (18, 49, "18-49"), (50, 64, "50-64"), (65, None, "65+"))


def age_band_expr(age, dob, default_dob: str):
    band = F.when(dob == F.lit(default_dob).cast("date"), "unknown").when(age < 0, "unknown")
    for lo, hi, label in AGE_BANDS:
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        band = band.when(cond, label)
    return band.otherwise("unknown")


def cases_by_age_band(reportable: DataFrame, default_dob: str = C.DEFAULT_DOB) -> DataFrame:
    from caseflow.functions import whole_years

    age = whole_years(F.col("dob"), F.col("lab_collection_date"))
    banded = reportable.withColumn("age_band", age_band_expr(age, F.col("dob"), default_dob))
    return status_table(banded, ["age_band"]).select("age_band", "negative", "positive", "unknown", "total")


def cases_by_demographics(reportable_demo: DataFrame) -> DataFrame:
    """Registry people per sex, race and ethnicity of their chosen record, by final status."""
    reg = reportable_demo.where(F.col("source") == "registry")
    return status_table(reg, ["sex", "race", "ethnicity"]).select(
        "sex", "race", "ethnicity", "negative", "positive", "unknown", "total"
    )


def persons_by_city(reportable_city: DataFrame, cities: DataFrame) -> DataFrame:
    """Reportable people per residence city of their chosen record, with a county-list flag.

    The city is upper-cased and stripped of surrounding white space, so
    spellings differing only in case share a row; ``in_county`` is 1 when the
    city is on the county city list.
    """
    from caseflow.functions import strip_upper
    from caseflow.operators.joins import lookup_flag

    normal = reportable_city.withColumn("city", strip_upper(F.col("city")))
    table = status_table(normal, ["city"])
    flagged = lookup_flag(table, "city", cities, "city", "in_county")
    return flagged.select("city", "negative", "positive", "unknown", "total", "pct_pos", "in_county")
