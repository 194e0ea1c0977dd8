"""Estimates built on the reports: nowcasting, forecasting, anomaly flags and a text classifier.

All of them are Spark aggregations, windows and MLlib estimators over the
cleaned tables; fitted parameters are one-row DataFrames joined back, never
values pulled to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import parse_mdy_slash


# ---- nowcasting ----------------------------------------------------------------

def nowcast_recent_cases(delays: DataFrame, horizon: int = 60, as_of=None) -> DataFrame:
    """Estimated eventual numbers of people for collection dates still filling in.

    Reporting triangle method (chain ladder). ``delays`` has the people ``n`` per
    collection date and ``delay_days`` until recorded. Only people recorded by
    ``as_of`` are seen; by default that is the latest collection date not after
    the latest recording day, i.e. the extract's own day. Over collection dates
    at least ``horizon`` days before ``as_of``, ``completeness(d)`` is the share
    of a date's people recorded within ``d`` days. A recent date observed ``d``
    days after collection is scaled up by ``1 / completeness(d)``.
    """
    recorded = F.date_add("lab_collection_date", F.col("delay_days"))
    if as_of is None:
        latest = delays.select(F.max(recorded)).scalar()
        as_of_col = delays.where(F.col("lab_collection_date") <= latest).select(F.max("lab_collection_date")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("date")
    age = F.datediff(as_of_col, F.col("lab_collection_date"))
    seen = delays.where(recorded <= as_of_col).withColumn("days_since", age)
    mature = seen.where(F.col("days_since") >= horizon)
    reached = F.explode(F.sequence(F.greatest("delay_days", F.lit(0)), F.lit(horizon - 1)))
    curve = mature.where(F.col("delay_days") < horizon).select(reached.alias("days_since"), "n").groupBy("days_since").agg(
        (F.sum("n") / mature.select(F.sum("n")).scalar()).alias("completeness"))
    recent = seen.where(F.col("days_since").between(0, horizon - 1)).groupBy("lab_collection_date", "days_since").agg(
        F.sum("n").alias("observed"))
    return recent.join(curve, "days_since", "left").select(
        "lab_collection_date", "observed", "days_since", "completeness",
        F.coalesce(F.col("observed") / F.col("completeness"), F.col("observed").cast("double")).alias("nowcast"))


# ---- forecasting ---------------------------------------------------------------

def extract_day(incidents: DataFrame) -> Column:
    """The latest day on which the raw registry extract says that an incident was created, as a scalar."""
    return incidents.select(F.max(parse_mdy_slash(F.col("DtCreate")))).scalar()


def forecast_daily_cases(cases: DataFrame, recorded_until, window_days: int = 14, horizon: int = 28,
                         damping: float = 0.85) -> DataFrame:
    """Forecast positive and total people per day from a damped log-linear trend of recent days.

    Fits ``log(1 + y) = a + b t`` by least squares over ``window_days`` calendar
    days, days without people counting as zero, and extends it ``horizon`` days
    ahead. The slope shrinks by the factor ``damping`` each day, as waves level off. The
    window ends with the latest collection date not after ``recorded_until`` (a date or
    scalar column: the extract's own day), so mistyped dates in the future change nothing.
    """
    until = recorded_until if isinstance(recorded_until, Column) else F.lit(recorded_until).cast("date")
    as_of_col = cases.where(F.col("lab_collection_date") <= until).select(F.max("lab_collection_date")).scalar()
    days = cases.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(as_of_col, window_days - 1), as_of_col,
                             F.expr("interval 1 day"))).alias("lab_collection_date"))
    daily = days.join(cases.select("lab_collection_date", "positive_per_day", "all_test_per_day"),
                      "lab_collection_date", "left").fillna(0, ["positive_per_day", "all_test_per_day"])
    t = F.datediff(F.col("lab_collection_date"), F.date_sub(as_of_col, window_days - 1)).cast("double")
    fit_rows = daily.select(t.alias("t"), F.log1p("positive_per_day").alias("yp"),
                            F.log1p("all_test_per_day").alias("ya"))

    def fit(y: str) -> list:
        n = F.count(F.lit(1))
        sx, sy = F.sum("t"), F.sum(y)
        sxx, sxy = F.sum(F.col("t") * F.col("t")), F.sum(F.col("t") * F.col(y))
        slope = (n * sxy - sx * sy) / (n * sxx - sx * sx)
        return [slope.alias(f"b_{y}"), ((sy - slope * sx) / n).alias(f"a_{y}")]

    params = fit_rows.agg(*fit("yp"), *fit("ya"))
    ahead = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_day"))
    tt = window_days - 1 + (damping * (1 - F.pow(F.lit(damping), "horizon_day")) / (1 - damping) if damping != 1 else F.col("horizon_day"))
    return ahead.select(
        F.date_add(as_of_col, F.col("horizon_day")).alias("forecast_date"),
        "horizon_day",
        F.greatest(F.expm1(F.col("a_yp") + F.col("b_yp") * tt), F.lit(0.0)).alias("positive_forecast"),
        F.greatest(F.expm1(F.col("a_ya") + F.col("b_ya") * tt), F.lit(0.0)).alias("all_test_forecast"),
    )


# ---- anomalies -----------------------------------------------------------------

def positivity_anomalies(reportable_wide: DataFrame, baseline_days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Days whose positivity departs from the trailing baseline, overall, per jurisdiction and per lab.

    For each (dimension, group, collection date) the baseline is the pooled
    positivity of the ``baseline_days`` days before it in the same group;
    a day is flagged when its score exceeds ``z_limit``. The score compares
    arcsines of square roots (Anscombe's transform), which is close to a normal
    deviate for any number of people, and half a case and half a non-case are
    added to the baseline, so a jump from 0% or 100% has a score too. The window runs over one row per
    group and day, after aggregation.
    """
    pos = F.col("final_stat") == C.POSITIVE
    parts = []
    for dim, col in (("overall", F.lit("all")), ("lhj", F.col("lhj")), ("performing_lab", F.col("performing_lab"))):
        parts.append(reportable_wide.select(F.lit(dim).alias("dimension"), col.alias("group_value"),
                                            "lab_collection_date", pos.alias("pos")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    daily = rows.groupBy("dimension", "group_value", "lab_collection_date").agg(
        F.count_if("pos").alias("positive"), F.count(F.lit(1)).alias("total"))
    day_no = F.datediff("lab_collection_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("dimension", "group_value").orderBy(day_no).rangeBetween(-baseline_days, -1)
    with_base = daily.withColumns({
        "base_pos": F.sum("positive").over(w), "base_total": F.sum("total").over(w)})
    p0 = (F.col("base_pos") + 0.5) / (F.col("base_total") + 1)
    p = F.col("positive") / F.col("total")
    seen = F.asin(F.sqrt((F.col("positive") + 0.375) / (F.col("total") + 0.75)))
    scored = with_base.withColumns({
        "pct_pos": p, "baseline_pct_pos": F.col("base_pos") / F.col("base_total"),
        "z_score": 2 * F.sqrt(F.col("total") + 0.5) * (seen - F.asin(F.sqrt(p0)))})
    flagged = scored.where(F.abs(F.col("z_score")) >= z_limit)
    return flagged.select("dimension", "group_value", "lab_collection_date", "positive", "total",
                          "pct_pos", "baseline_pct_pos", "z_score")


# ---- result-text classifier ----------------------------------------------------------

CLASS_LABELS = (C.POSITIVE, C.NEGATIVE, C.INVALID)


def labelled_texts(labs_clean: DataFrame) -> DataFrame:
    """Distinct (organism, result) texts with their rule label and row count.

    Invalid or Pending folds into Invalid; Unknown texts get a null label.
    """
    label = (F.when(F.col("lab_status") == C.POSITIVE, C.POSITIVE)
             .when(F.col("lab_status") == C.NEGATIVE, C.NEGATIVE)
             .when(F.col("lab_status") == C.INVALID_OR_PENDING, C.INVALID))
    text = F.concat_ws(" | ", F.coalesce("resulted_org", F.lit("")), F.coalesce("results", F.lit("")))
    return labs_clean.groupBy("resulted_org", "results", "lab_status").agg(F.count(F.lit(1)).alias("n")).select(
        "resulted_org", "results", "n", label.alias("label"), F.lower(text).alias("text"))


def _text_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler

    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
        NGram(n=2, inputCol="tokens", outputCol="bigrams"),
        HashingTF(inputCol="tokens", outputCol="uni_tf", numFeatures=1 << 12),
        HashingTF(inputCol="bigrams", outputCol="bi_tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=["uni_tf", "bi_tf"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", weightCol="w",
                           maxIter=50, regParam=0.001, family="multinomial"),
    ])


def fit_text_classifier(labelled: DataFrame, holdout_fraction: float = 0.2, seed: int = 11):
    """Fit on rule-labelled texts; returns (model, held-out accuracy DataFrame).

    The split is by a hash of the text, so a text is never on both sides.
    Rows are weighted by the square root of their frequency.
    """
    known = labelled.where(F.col("label").isNotNull()).withColumn("w", F.sqrt(F.col("n").cast("double")))
    bucket = (F.abs(F.xxhash64("text", F.lit(seed))) % 1000) < int(holdout_fraction * 1000)
    train, test = known.where(~bucket), known.where(bucket)
    model = _text_pipeline().fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    accuracy = scored.agg(
        (F.sum(F.when(predicted == F.col("label"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"),
        F.count(F.lit(1)).alias("held_out_texts"))
    return model, accuracy


def result_text_classifier(labs_clean: DataFrame) -> DataFrame:
    """Predicted status for each distinct text the keyword rules leave Unknown."""
    labelled = labelled_texts(labs_clean)
    model, _ = fit_text_classifier(labelled)
    labels = model.stages[0].labels
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    unknown = labelled.where(F.col("lab_status") == C.UNKNOWN)
    scored = PipelineModel(stages=model.stages[1:]).transform(unknown)
    probs = vector_to_array("probability")
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select("resulted_org", "results", "n", predicted.alias("predicted_status"),
                         F.array_max(probs).alias("confidence"))
