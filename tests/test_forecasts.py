"""Forecast jobs on invented series with a known course."""

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from meteolake.functions.scalars import normal_quantile
from meteolake.operators.metrics import normal_points
from meteolake.plans.baselines import decomposition_hourly_table, month_hour_table, origin_rows, persistence_plus_delta_table


def wide(spark, target, start, hours, temp, rain=lambda t: 0.0):
    """Rows of the combined table for one target."""
    rows = []
    for h in range(hours):
        t = start + dt.timedelta(hours=h)
        rows.append((target, t, temp(t), 80.0, rain(t), 3.0, 1015.0, None, 1010.0))
    return spark.createDataFrame(rows, "target string, time timestamp_ntz, temp double, rhum double, prcp double, wspd double, pres double, temp_west double, pres_west double")


def test_normal_quantiles(spark):
    p = [1e-300, 1e-20, 1e-7, 0.01, 0.074, 0.076, 0.3, 0.5, 0.8, 0.99, 1 - 1e-9]
    got = spark.createDataFrame([(x,) for x in [*p, 0.0, 1.0, None]], "p double").select("p", normal_quantile("p").alias("q")).collect()
    for r in got[: len(p)]:
        assert r.q == pytest.approx(NormalDist().inv_cdf(r.p), rel=1e-12, abs=1e-14)
    assert [r.q for r in got[len(p) :]] == [None] * 3


def test_points_of_a_quantile_plot(spark):
    rows = [("a", i, e) for i, e in enumerate([3.0, 1.0, 1.0, 5.0, None])] + [("flat", i, 2.0) for i in range(3)]
    got = normal_points(spark.createDataFrame(rows, "k string, i int, e double"), ["k"], "e", ["i"]).orderBy("rank").collect()
    deviation = math.sqrt(11 / 4)
    assert [r.sample for r in got] == pytest.approx([x / deviation for x in (-1.5, -1.5, 0.5, 2.5)])
    assert [r.theoretical for r in got] == pytest.approx([NormalDist().inv_cdf(i / 5) for i in (1, 2, 3, 4)])


@pytest.mark.parametrize("horizon", [1, 24])
def test_hourly_forecasts_of_a_regular_series(spark, horizon):
    start = dt.datetime(2021, 1, 1)
    rows = [("A", start + dt.timedelta(hours=h), float(h % 24)) for h in range(24 * 800)]
    r = origin_rows(spark.createDataFrame(rows, "station string, time timestamp_ntz, temp double"), horizon)
    for table in (persistence_plus_delta_table(r), month_hour_table(r), decomposition_hourly_table(r)):
        got = table.agg(F.count("*").alias("n"), F.max(F.abs(F.col("y_true") - F.col("y_pred"))).alias("e"), F.max("time").alias("t")).first()
        assert got.n == 365 * 24 - horizon and got.e < 1e-6 and got.t == rows[-1][1]
