"""Learned reports: clearance scoring and weekly volume forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.reports import delay_minutes
from blotter.sources.inputs import ensure_checkpoint_dir

CATEGORICAL = ("ucr_code", "district", "council_district", "location_type", "sector")


def clearance_features(current: DataFrame) -> DataFrame:
    """Per report: categorical descriptors and numeric timing features, NULLs made explicit."""
    occ = F.col("occ_date_time")
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    delay = delay_minutes(current)
    return current.select(
        "incident_report_number",
        "clearance_status",
        *cats,
        F.coalesce(F.col("family_violence").cast("double"), F.lit(0.5)).alias("family_violence"),
        F.coalesce(F.hour(occ).cast("double"), F.lit(12.0)).alias("hour"),
        F.coalesce(F.dayofweek(occ).cast("double"), F.lit(4.0)).alias("weekday"),
        F.coalesce(F.log1p(F.greatest(delay, F.lit(0.0)) / 60.0), F.lit(0.0)).alias("log_delay_hours"),
    )


def clearance_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    encoded = [f"{c}_oh" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, "family_violence", "hour", "weekday", "log_delay_hours"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ])


def labelled(features: DataFrame) -> DataFrame:
    label = F.when(F.col("clearance_status").isin("C", "O"), 1.0).when(F.col("clearance_status") == "N", 0.0)
    return features.withColumn("label", label)


def fit_clearance_model(features: DataFrame, **kwargs):
    """Logistic regression on decided reports: cleared (C, O) against not cleared (N)."""
    return clearance_pipeline(**kwargs).fit(labelled(features).where(F.col("label").isNotNull()))


def clearance_classifier(current: DataFrame, **kwargs) -> DataFrame:
    """Scores open reports (no clearance status yet) by their chance of being cleared."""
    ensure_checkpoint_dir(current.sparkSession)
    features = clearance_features(current).checkpoint()
    model = fit_clearance_model(features, **kwargs)
    open_reports = features.where(F.col("clearance_status").isNull())
    scored = model.transform(open_reports)
    return scored.select(
        "incident_report_number",
        vector_to_array(F.col("probability"))[1].alias("clearance_score"),
    )


def weekly_class_counts(current: DataFrame, code_classes: DataFrame) -> DataFrame:
    """Incidents per ISO week (Monday) and offense class; an incident counts once per class."""
    joined = current.where(F.col("rep_date").isNotNull()).join(
        code_classes, current["ucr_code"] == code_classes["apd_code"], "left"
    )
    return joined.groupBy(
        F.col("code_crime_type"), F.date_trunc("week", F.col("rep_date")).cast("date").alias("week")
    ).agg(F.count("*").alias("incidents"))


def forecast_weekly(counts: DataFrame, horizon: int = 8) -> DataFrame:
    """Per class, a linear trend over all its weeks extended ``horizon`` weeks past the last week of any class.

    Missing weeks count 0. The fit uses Spark's regression aggregates, one
    row per class; forecasts are clipped at zero.
    """
    last = counts.agg(F.max("week")).first()[0]
    spans = counts.groupBy("code_crime_type").agg(F.min("week").alias("first"), F.lit(last).cast("date").alias("last"))
    calendar = spans.select("code_crime_type", "last", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    filled = calendar.join(counts, ["code_crime_type", "week"], "left").select(
        "code_crime_type", "week", "last", F.coalesce("incidents", F.lit(0)).cast("double").alias("y")
    )
    t = (F.datediff("week", "last") / 7).cast("double")
    fit = filled.withColumn("t", t).groupBy("code_crime_type", "last").agg(
        F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"), F.avg("y").alias("mean")
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"), F.col("mean"))
    return ahead.select(
        "code_crime_type",
        F.date_add("last", F.col("step") * 7).alias("week"),
        F.col("step").cast("int").alias("weeks_ahead"),
        F.greatest(trend, F.lit(0.0)).alias("forecast"),
    )


def incident_volume_forecast(current: DataFrame, code_classes: DataFrame, horizon: int = 8) -> DataFrame:
    return forecast_weekly(weekly_class_counts(current, code_classes), horizon)

