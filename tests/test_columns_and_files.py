"""Table-level column operators and the CSV readers and writers."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from meteolake.functions.scalars import period_label
from meteolake.operators import columns as C
from meteolake.sources.files import read_series_csv, read_stations, write_series_csv

T0 = dt.datetime(2024, 3, 1)


def _series(spark):
    rows = [("A", T0 + dt.timedelta(hours=h), float(h), None if h == 2 else float(10 + h)) for h in range(6)]
    # Odd rows: NaN and null in the measures.
    rows.append(("B", T0, float("nan"), None))
    return spark.createDataFrame(rows, "station string, time timestamp_ntz, temp double, wpgt double")


def test_time_slice_bounds(spark):
    df = _series(spark)
    got = C.time_slice(df, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)).where("station = 'A'")
    assert sorted(r["temp"] for r in got.collect()) == [1.0, 2.0, 3.0]
    assert C.time_slice(df, None, T0).count() == 2
    plan = C.time_slice(df, T0, None)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan


def test_fills_and_select(spark):
    df = _series(spark)
    filled = {(r["station"], r["time"]): r for r in C.fill_constant(df, 0.0, ["temp"]).collect()}
    assert filled[("B", T0)]["temp"] == 0.0
    gust = {(r["station"], r["time"]): r for r in C.fill_from_column(df, "wpgt", "temp").collect()}
    assert gust[("A", T0 + dt.timedelta(hours=2))]["wpgt"] == 2.0
    assert gust[("A", T0)]["wpgt"] == 10.0
    sel = C.select_available(df, ["station", "time"], ["temp", "absent", "wpgt"], suffix="west")
    assert sel.columns == ["station", "time", "temp_west", "wpgt_west"]


def test_lead_and_lagged_trend(spark):
    df = _series(spark).where("station = 'A'")
    got = df.select("time", C.lead_target("temp", 2).alias("lead"), C.lagged_trend("temp").alias("trend")).orderBy("time").collect()
    assert [r["lead"] for r in got] == [2.0, 3.0, 4.0, 5.0, None, None]
    assert [r["trend"] for r in got] == [None, None, 1.0, 1.0, 1.0, 1.0]


def test_profile_lookup_and_attach(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "month int, x double")
    prof = spark.createDataFrame([(1, 10.0), (2, 20.0)], "month int, clim double")
    got = {r["month"]: r["clim"] for r in C.profile_lookup(df, prof, ["month"], "clim", default=-1.0).collect()}
    assert got == {1: 10.0, 2: 20.0, 3: -1.0}
    target = spark.createDataFrame([(1, 5.0), (2, None)], "month int, y double")
    assert C.attach_target(df, target, ["month"], "y").count() == 1
    assert C.attach_target(df, target, ["month"], "y", drop_null=False).count() == 2


def test_numeric_features_and_gradients(spark):
    df = spark.createDataFrame([("a", "1.5", 2, "x"), ("b", "oops", 3, "y")], "station string, s string, i int, label string")
    got = C.numeric_features(df, exclude=["station"]).collect()
    assert [r["s"] for r in got] == [1.5, None]
    assert set(got[0].asDict()) == {"station", "s", "i", "label"}
    wide = spark.createDataFrame([(10.0, 12.0, 1000.0, 998.0)], "temp double, temp_west double, pres double, pres_west double")
    g = C.spatial_gradients(wide, ["temp", "pres"], ["west"]).collect()[0]
    assert g["diff_temp_west"] == 2.0 and g["diff_pres_west"] == -2.0


def test_period_label(spark):
    times = [T0 + dt.timedelta(hours=h) for h in (0, 5, 6, 17, 18, 23)]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz")
    label, start = period_label("time")
    got = df.select("time", label.alias("p"), start.alias("s")).orderBy("time").collect()
    prev_evening = T0 - dt.timedelta(hours=6)
    assert [(r["p"], r["s"]) for r in got] == [
        ("night", prev_evening), ("night", prev_evening), ("day", T0 + dt.timedelta(hours=6)),
        ("day", T0 + dt.timedelta(hours=6)), ("night", T0 + dt.timedelta(hours=18)), ("night", T0 + dt.timedelta(hours=18)),
    ]


def test_csv_round_trip_and_station_files(spark):
    root = tempfile.mkdtemp(prefix="series-", dir="/tmp")
    a, b = f"{root}/a.csv", f"{root}/b.csv"
    with open(a, "w") as f:
        f.write("time,temp,rhum\n2024-03-01 00:00:00,1.5,80\n2024-03-01 01:00:00,bad,81\n")
    with open(b, "w") as f:
        f.write("time,temp\n2024-03-01 00:00:00,3.0\n")
    s = read_series_csv(spark, a).orderBy("time").collect()
    assert s[0]["time"] == T0 and s[0]["temp"] == 1.5 and s[1]["temp"] is None
    both = read_stations(spark, {"A": a, "B": b})
    rows = {(r["station"], r["time"]): r for r in both.collect()}
    assert rows[("B", T0)]["rhum"] is None and rows[("A", T0)]["rhum"] == 80.0
    out = f"{root}/out"
    write_series_csv(both, out)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 3 and "station" in back.columns
    with pytest.raises(Exception):
        read_series_csv(spark, f"{root}/missing.csv").count()
    assert not math.isnan(rows[("A", T0)]["temp"])
