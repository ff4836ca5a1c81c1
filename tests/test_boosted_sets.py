"""The models of all temperature feature sets are fitted at the same time."""

import datetime as dt
import threading

from pyspark.sql import functions as F

from meteolake.plans import models


def test_feature_sets_are_fitted_at_once(spark, monkeypatch):
    rows = spark.createDataFrame([("A", dt.date(2024, 1, d), "day", float(d), 1.0) for d in (1, 2, 3)], "station string, date date, period string, target double, x double")
    together = threading.Barrier(3, timeout=60)

    def fitted(table, feats):
        together.wait()
        assert feats == ["x"]
        return table.select("station", "date", "period", F.col("target").alias("y_true"), F.col("target").alias("y_pred")), {}

    for name in ("filled_grid", "combined"):
        monkeypatch.setattr(models, name, lambda *_: None)
    for name in ("snapshot_feature_table", "lag_feature_table"):
        monkeypatch.setattr(models.X, name, lambda _: rows)
    monkeypatch.setattr(models.X, "spatial_feature_table", lambda _: rows.withColumnsRenamed({"target": "target_temp", "station": "target"}))
    monkeypatch.setattr(models, "boosted_temperature", fitted)
    found = models.temperature_boosted_day_night(spark, "unused").groupBy("feature_set").count().collect()
    assert {tuple(r) for r in found} == {("snapshot", 3), ("lag", 3), ("spatial", 3)}
