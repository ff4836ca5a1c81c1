"""Baseline forecasts against plain Python on made-up series."""

import datetime as dt
import random
from collections import defaultdict
from statistics import linear_regression, mean, pstdev

import pytest
from pyspark.sql import functions as F

from meteolake.operators.baselines import hashed_normal, hashed_uniform
from meteolake.plans import baselines as B

ROWS = "station string, date date, period string, split string, y_true double, today double"


@pytest.fixture(scope="module")
def daily():
    """(date, period, split, truth, today) over two years, the second one held out; March is never trained on."""
    rng, first = random.Random(4), dt.date(2021, 1, 1)
    dates = [first + dt.timedelta(days=i) for i in range(0, 730, 3)]
    rows = [(d, p, "train" if d.year == 2021 else "test", rng.uniform(-9, 30), rng.uniform(-9, 30)) for d in dates for p in ("day", "night")]
    return [r for r in rows if r[2] == "test" or r[0].month != 3]


def forecasts(df):
    return {(r["date"], r["period"]): r["y_pred"] for r in df.collect()}


def close(found, wanted):
    assert wanted and set(found) == set(wanted)
    assert found == {k: pytest.approx(x, abs=1e-8) for k, x in wanted.items()}


def decomposed(daily, period):
    """Forecasts by date and the deviation of what the fit leaves over."""
    number = lambda d: (d - dt.date(1970, 1, 1)).days
    train = [(d, y) for d, p, split, y, _ in daily if p == period and split == "train"]
    slope, start = linear_regression([number(d) for d, _ in train], [y for _, y in train])
    rest = defaultdict(list)
    for d, y in train:
        rest[d.timetuple().tm_yday].append(y - start - slope * number(d))
    left = [x - mean(v) for v in rest.values() for x in v]
    test = [d for d, p, split, *_ in daily if p == period and split == "test"]
    return {d: start + slope * number(d) + mean(rest.get(d.timetuple().tm_yday, [0.0])) for d in test}, pstdev(left)


def test_daily_baselines(spark, daily):
    rows = spark.createDataFrame([("A", *r) for r in daily], ROWS)
    test = [r for r in daily if r[2] == "test"]
    close(forecasts(B.persistence_table(rows)), {(d, p): today for d, p, _, _, today in test})
    months = defaultdict(list)
    for d, p, split, y, _ in daily:
        if split == "train":
            months[p, d.month].append(y)
            months[p].append(y)
    close(forecasts(B.monthly_mean_table(rows)), {(d, p): mean(months.get((p, d.month)) or months[p]) for d, p, *_ in test})
    close(forecasts(B.decomposition_table(rows)), {(d, p): y for p in ("day", "night") for d, y in decomposed(daily, p)[0].items()})
    sigma = {r["period"]: r["_sigma"] for r in B.decomposition_parts(rows).select("period", "_sigma").distinct().collect()}
    assert sigma == {p: pytest.approx(decomposed(daily, p)[1], abs=1e-8) for p in ("day", "night")}


def test_draws_are_even_and_repeatable(spark):
    draws = spark.range(20_000).select("id", hashed_uniform(1, F.col("id")).alias("u"), hashed_normal(1, F.col("id")).alias("z"))
    r = draws.agg(F.avg("u"), F.stddev("u"), F.avg("z"), F.stddev("z"), F.min("u"), F.max("u")).first()
    assert tuple(r)[:4] == (pytest.approx(0.5, abs=0.01), pytest.approx(12**-0.5, abs=0.01), pytest.approx(0, abs=0.03), pytest.approx(1, abs=0.03))
    assert 0 < r[4] and r[5] < 1
    assert draws.repartition(7).exceptAll(draws).count() == 0


def test_hourly_baselines(spark):
    rng, first = random.Random(9), dt.datetime(2021, 12, 25)
    times = [first + dt.timedelta(hours=i) for i in range(24 * 380)]
    temp = {t: rng.uniform(-9, 30) for t in times}
    temp[times[30]] = None
    g = spark.createDataFrame([("A", t, temp[t]) for t in times], "station string, time timestamp_ntz, temp double")
    day, cut = dt.timedelta(days=1), times[-1] - dt.timedelta(days=365)
    train = [t for t in times if t <= cut]
    test = [t for t in times if t > cut and t + day in temp]
    rows = B.origin_rows(g, 24).cache()
    found = lambda df: {r["time"]: (r["y_true"], r["y_pred"]) for r in df.collect()}
    known = lambda xs: [x for x in xs if x is not None]

    def check(df, predict):
        wanted = {t + day: y for t in test if (y := predict(t)) is not None}
        got = found(df)
        assert wanted and set(got) == set(wanted)
        assert all(got[t] == (temp[t], pytest.approx(y, abs=1e-8)) for t, y in wanted.items())

    change = {h: mean(temp[t + day] - temp[t] for t in train if t.hour == h and temp[t] is not None and temp[t + day] is not None) for h in range(24)}
    check(B.persistence_plus_delta_table(rows), lambda t: temp[t] + change[t.hour])

    overall, profile = mean(known(temp[t] for t in train)), defaultdict(list)
    for t in train:
        profile[t.month, t.hour] += known([temp[t]])
    check(B.month_hour_table(rows), lambda t: mean(profile[t.month, t.hour]) if profile[t.month, t.hour] else overall)

    number = lambda t: (t.date() - dt.date(1970, 1, 1)).days
    known_hours = [t for t in train if temp[t] is not None]
    slope, start = linear_regression([number(t) for t in known_hours], [temp[t] for t in known_hours])
    left = {t: temp[t] - start - slope * number(t) for t in known_hours}
    by_day, by_hour = defaultdict(list), defaultdict(list)
    for t, x in left.items():
        by_day[t.timetuple().tm_yday].append(x)
    for t, x in left.items():
        by_hour[t.hour].append(x - mean(by_day[t.timetuple().tm_yday]))
    check(B.decomposition_hourly_table(rows), lambda t: start + slope * number(t + day) + mean(by_day.get((t + day).timetuple().tm_yday, [0.0])) + mean(by_hour[t.hour]))


def test_rain_baselines(spark, monkeypatch):
    """Trained on January with 15 wet days and a dry February."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(430)]
    rows = [("A", d, d.month, int(i < 30 and i % 2), int(i < 29 and (i + 1) % 2), "train" if i < 59 else "test") for i, d in enumerate(days)]
    frame = spark.createDataFrame(rows, "target string, date date, month int, rain_today int, rain_tomorrow int, split string")
    monkeypatch.setattr(B, "rain_rows", lambda spark, data_dir: frame)
    kept = B.rain_persistence(spark, "").collect()
    assert {r["date"]: (r["y_true"], r["y_pred"]) for r in kept} == {r[1]: (r[4], r[3]) for r in rows if r[5] == "test"}
    rate = mean(r[4] for r in rows if r[5] == "train")
    drawn = B.rain_random(spark, "").groupBy("variant").agg(F.avg("p").alias("p"), F.avg("y_pred").alias("y"), F.count("*").alias("n")).collect()
    assert {r["variant"]: (r["p"], r["n"]) for r in drawn} == {"half": (0.5, 371), "train_rate": (pytest.approx(rate), 371)}
    assert all(r["y"] == pytest.approx(r["p"], abs=0.1) for r in drawn)
    monthly = {r["date"].month: r["p"] for r in B.rain_random_monthly(spark, "").collect()}
    assert monthly == {m: pytest.approx({1: 15 / 31, 2: 0.0}.get(m, rate)) for m in range(1, 13)}
