"""Learned reports checked by held-out accuracy on rows with a signal the test builds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from blotter.operators.models import clearance_features, fit_clearance_model, forecast_weekly, labelled


def test_classifier_beats_chance_on_held_out_rows(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        code = rng.choice([600, 900, 1200])
        cleared = rng.random() < {600: 0.15, 900: 0.5, 1200: 0.85}[code]
        status = ("C" if cleared else "N") if i % 10 else None
        rows.append((i, code, 1 + i % 9, 1 + i % 10, "STREET", "AD", None, status, t0, t0 + dt.timedelta(hours=i % 48)))
    df = spark.createDataFrame(rows, "incident_report_number long, ucr_code int, district int, council_district int, "
                                     "location_type string, sector string, family_violence boolean, clearance_status string, "
                                     "occ_date_time timestamp, rep_date_time timestamp")
    feats = labelled(clearance_features(df)).where("label IS NOT NULL")
    train, test = feats.randomSplit([0.7, 0.3], seed=3)
    model = fit_clearance_model(train.drop("label"))
    scored = model.transform(test)
    accuracy = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    base_rate = test.select(F.avg("label")).first()[0]
    assert accuracy > max(base_rate, 1 - base_rate) + 0.05


def test_forecast_follows_a_trend_better_than_last_value(spark):
    start = dt.date(2024, 1, 1)
    rows = [("A", start + dt.timedelta(weeks=w), 10 + 2 * w) for w in range(40)]
    counts = spark.createDataFrame(rows, "code_crime_type string, week date, incidents long")
    history = counts.where(F.col("week") < start + dt.timedelta(weeks=32))
    fc = {r["weeks_ahead"]: r["forecast"] for r in forecast_weekly(history, horizon=8).collect()}
    actual = {w - 31: 10 + 2 * w for w in range(32, 40)}
    trend_error = sum(abs(fc[k] - actual[k]) for k in actual)
    naive_error = sum(abs(10 + 2 * 31 - actual[k]) for k in actual)
    assert trend_error < naive_error / 4
