"""The rows of the rain models are prepared once, not in every pass of a learner."""

import datetime as dt

from meteolake.plans import models


def test_rain_rows_are_prepared_once(spark, monkeypatch):
    terms = ", ".join(f"{c} double" for c in models.RAIN_TERMS)
    days = [("A", dt.date(2023, 1, 1) + dt.timedelta(days=i), *[float(i)] * len(models.RAIN_TERMS), i % 2) for i in range(400)]
    rows = spark.createDataFrame(days, f"target string, date date, {terms}, rain_tomorrow int")
    monkeypatch.setattr(models, "combined", lambda *_: rows)
    monkeypatch.setattr(models, "rain_era", lambda wide: wide)
    monkeypatch.setattr(models.X, "rain_daily_feature_table", lambda wide: wide)
    split = models.rain_split(spark, "unused")
    assert {tuple(r) for r in split.groupBy("split").count().collect()} == {("train", 35), ("test", 365)}
    assert "Window" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_hourly_rain_rows_are_prepared_once(spark, monkeypatch):
    terms = ", ".join(f"{c} double" for c in models.NEXT_HOUR_TERMS)
    hours = [("A", dt.datetime(2023, 1, 1) + dt.timedelta(hours=i), *[float(i)] * len(models.NEXT_HOUR_TERMS), i % 2) for i in range(48)]
    rows = spark.createDataFrame(hours, f"target string, time timestamp_ntz, {terms}, rain_next_hour int")
    monkeypatch.setattr(models, "combined", lambda *_: rows)
    monkeypatch.setattr(models, "rain_era", lambda wide: wide)
    monkeypatch.setattr(models.X, "next_hour_rain_feature_table", lambda wide: wide)
    found = models.weighted_boosted_classifier(spark, "unused")
    assert {(r.y_true, r.prob) for r in found.collect()} == {(0, 0.5), (1, 0.5)}
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
