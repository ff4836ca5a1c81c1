"""Feature tables against lookups by hour in plain Python.  The readings are
made up: six days around a year's end with missing values, a neighbour that
never reports and, in the aligned table, an hour without a row."""

import datetime as dt
import math
import random
from statistics import mean, stdev

import pytest

from meteolake.operators.joins import ROLES
from meteolake.plans import features

MEASURES = ("temp", "pres", "rhum", "wspd", "cldc", "prcp", "wdir")
NEIGHBOR = ("temp", "pres", "prcp", "wspd", "rhum", "wdir")
START, DAYS = dt.datetime(2023, 12, 29), 6
HOUR = dt.timedelta(hours=1)


class Readings:
    """Values by column and hour; ``None`` where missing."""

    def __init__(self, columns, starts=(START,), days=DAYS, without=()):
        rng = random.Random(7)
        self.times = [s + i * HOUR for s in starts for i in range(24 * days) if s + i * HOUR not in without]
        self.values = {(c, t): rng.choice([0.0, 0.0, 0.0, rng.uniform(0.1, 3)]) if c.startswith("prcp") else rng.uniform(1, 99) for c in columns for t in self.times}
        self.columns = columns

    def __call__(self, column, time, hours=0):
        return self.values.get((column, time + hours * HOUR))

    def change(self, column, time, hours):
        return minus(self(column, time), self(column, time, -hours))

    def over(self, column, time, first, last):
        """Known values from ``first`` to ``last`` hours after ``time``."""
        return [x for h in range(first, last + 1) if (x := self(column, time, h)) is not None]

    def frame(self, spark, key):
        rows = [("A", t, *[self(c, t) for c in self.columns]) for t in self.times]
        return spark.createDataFrame(rows, f"{key} string, time timestamp_ntz, " + ", ".join(f"{c} double" for c in self.columns))


def minus(a, b):
    return None if a is None or b is None else a - b


def average(values):
    return mean(values) if values else None


def season(t, days=365):
    angle = 2 * math.pi * t.timetuple().tm_yday / days
    return {"doy_sin": math.sin(angle), "doy_cos": math.cos(angle)}


def dew(temp, rhum):
    return None if temp is None or rhum is None else temp - (100 - rhum) / 5


def assert_rows(found, keys, wanted, drop_null=True):
    """``found`` has exactly the ``wanted`` rows, by key; with ``drop_null`` only those without a null."""
    wanted = {k: r for k, r in wanted.items() if not drop_null or None not in r.values()}
    rows = {tuple(r[k] for k in keys): r.asDict() for r in found.collect()}
    assert wanted and set(rows) == set(wanted)
    for key, row in wanted.items():
        assert {c: rows[key][c] for c in row} == {c: x if x is None or isinstance(x, (int, str)) else pytest.approx(x, abs=1e-9) for c, x in row.items()}
    assert set(next(iter(wanted.values()))) | set(keys) | {"station", "target"} >= set(found.columns)


@pytest.fixture(scope="module")
def grid():
    r = Readings(MEASURES)
    for column, day, hour in (("temp", 1, 5), ("pres", 2, 2), ("rhum", 3, 17), ("temp", 4, 23), ("wspd", 4, 5)):
        r.values[column, START + dt.timedelta(days=day, hours=hour)] = None
    return r


@pytest.fixture(scope="module")
def wide():
    r = Readings((*MEASURES, *(f"{m}_{role}" for role in ROLES for m in NEIGHBOR)), without={START + 50 * HOUR})
    for t in r.times:
        r.values["prcp_south", t] = None
    r.values["temp_west", START + 53 * HOUR] = None
    r.values["prcp", START + 80 * HOUR] = None
    return r


def periods(r):
    """(date, period, snapshot hour, mean temperature) of every period with a row."""
    for day in range(DAYS):
        date = START + dt.timedelta(days=day)
        yield date, "day", date + 5 * HOUR, average(r.over("temp", date, 6, 17))
        yield date, "night", date + 17 * HOUR, average(r.over("temp", date, 18, 29))


def test_day_night_targets(spark, grid):
    means = {(date.date(), p): x for date, p, _, x in periods(grid)}
    dates = [START.date() + dt.timedelta(days=i) for i in range(-1, DAYS)]
    means[dates[0], "night"] = average(grid.over("temp", START, 0, 5))  # the first hours belong to the evening before
    wanted = {(d,): {"temp_day": means.get((d, "day")), "temp_night": means.get((d, "night")), "target_temp_day": means.get((d + dt.timedelta(days=1), "day")), "target_temp_night": means.get((d + dt.timedelta(days=1), "night"))} for d in dates}
    assert_rows(features.day_night_target_table(grid.frame(spark, "station")), ["date"], wanted, drop_null=False)


def test_snapshot_features(spark, grid):
    wanted = {}
    for date, period, s, target in periods(grid):
        wanted[date.date(), period] = {
            **{f"{m}_now": grid(m, s) for m in ("temp", "pres", "rhum", "wspd", "cldc", "prcp")}, "pres_trend_3h": grid.change("pres", s, 3),
            "temp_trend_1h": grid.change("temp", s, 1), "temp_trend_3h": grid.change("temp", s, 3), "dew_point": dew(grid("temp", s), grid("rhum", s)),
            **season(date), "month": date.month, "target": target,
        }
    assert_rows(features.snapshot_feature_table(grid.frame(spark, "station")), ["date", "period"], wanted)


def test_lag_features(spark, grid):
    wanted = {}
    for date, period, s, target in periods(grid):
        row = {f"{m}_lag_{k}h": grid(m, s, -k) for m in ("temp", "pres", "rhum", "wspd") for k in (0, 1, 3, 6, 12, 24)}
        row |= {f"{m}_trend_{k}h": grid.change(m, s, k) for m, k in (("temp", 3), ("temp", 12), ("pres", 6), ("pres", 24))}
        for m in ("temp", "pres"):
            for n in (6, 24):
                x = grid.over(m, s, -n, -1)
                row |= {f"{m}_mean_{n}h": mean(x) if len(x) == n else None, f"{m}_std_{n}h": stdev(x) if len(x) == n else None}
        wanted[date.date(), period] = {**row, "dew_point": dew(grid("temp", s), grid("rhum", s)), **season(date), "month": date.month, "target": target}
    assert_rows(features.lag_feature_table(grid.frame(spark, "station")), ["date", "period"], wanted, drop_null=False)


def test_spatial_features(spark, wide):
    wanted = {}
    for date, period, s, target in periods(wide):
        row = {f"{m}_start": wide(m, s) for m in ("temp", "pres", "rhum", "wspd")}
        row |= {f"diff_{m}_{r}": minus(wide(f"{m}_{r}", s), wide(m, s)) for r in ROLES for m in ("temp", "pres")}
        angle = math.radians(wide("wdir", s))
        wanted[date.date(), period] = {**row, "wdir_sin": math.sin(angle), "wdir_cos": math.cos(angle), **season(date), "target_temp": target}
    assert wanted[dt.date(2023, 12, 31), "day"]["diff_temp_west"] is None
    assert_rows(features.spatial_feature_table(wide.frame(spark, "target")), ["date", "period"], wanted)


def rain(r, date):
    """Rain total of a date, and whether it was wet; (None, None) without rows."""
    x = r.over("prcp", date, 0, 23)
    return (sum(x), int(sum(x) > 0)) if x else (None, None)


def test_rain_daily_features(spark, wide):
    wanted = {}
    for day in range(DAYS):
        date = START + dt.timedelta(days=day)
        total, wet = rain(wide, date)
        wanted[date.date(),] = {
            "prcp": total, **{m: average(wide.over(m, date, 0, 23)) for m in ("temp", "pres", "rhum", "wspd")}, **season(date), "rain_today": wet,
            "month": date.month, "day_of_year": date.timetuple().tm_yday, "rain_tomorrow": rain(wide, date + 24 * HOUR)[1],
        }
    assert_rows(features.rain_daily_feature_table(wide.frame(spark, "target")), ["date"], wanted)


def test_rain_snapshot_features(spark, wide):
    wanted = {}
    for day in range(DAYS):
        date = START + dt.timedelta(days=day)
        s, (before, wet) = date + 23 * HOUR, rain(wide, date - 24 * HOUR)
        angle = math.radians(wide("wdir", s))
        whole = lambda n: all(s - h * HOUR in wide.times for h in range(1, n + 1))
        wanted[date.date(),] = {
            **{m: wide(m, s) for m in ("temp", "pres", "rhum", "wspd")}, "dew_point": dew(wide("temp", s), wide("rhum", s)), "rhum_rise_3h": wide.change("rhum", s, 3),
            "prcp_1d": before, **season(date), "wdir_sin": math.sin(angle), "wdir_cos": math.cos(angle), "rain_yesterday_any": wet,
            **{f"neighbor_rain_{n}h_{r}": int(whole(n) and sum(wide.over(f"prcp_{r}", s, -n, -1)) > 0) for r in ROLES for n in (6, 12)},
            "rain_tomorrow": rain(wide, date + 24 * HOUR)[1],
        }
    found = features.rain_snapshot_feature_table(wide.frame(spark, "target"))
    last = START.date() + dt.timedelta(days=DAYS - 1)
    assert_rows(found.where(found.date < last), ["date"], wanted)


def test_daily_summary_features(spark, grid):
    wanted, mid = {}, lambda date: average(grid.over("temp", date, 0, 23))
    for day in range(DAYS):
        date = START + dt.timedelta(days=day)
        x, evening, morning = grid.over("temp", date, 0, 23), average(grid.over("temp", date, 20, 23)), average(grid.over("temp", date, 6, 9))
        wanted[date.date(),] = {
            "temp_mean": mean(x), "temp_min": min(x), "temp_max": max(x), "temp_std": stdev(x), **{f"{m}_mean": average(grid.over(m, date, 0, 23)) for m in ("rhum", "pres", "wspd")},
            "prcp_sum": sum(grid.over("prcp", date, 0, 23)), "temp_last": x[-1], "pres_last": grid.over("pres", date, 0, 23)[-1], "temp_range": max(x) - min(x),
            "evening_temp": evening, "morning_temp": morning, "evening_morning_diff": evening - morning, **season(date),
            "temp_mean_lag1": mid(date - 24 * HOUR), "temp_mean_lag2": mid(date - 48 * HOUR), "target": mid(date + 24 * HOUR),
        }
    assert_rows(features.daily_summary_feature_table(grid.frame(spark, "station")), ["date"], wanted)


def test_hourly_lag_features(spark, grid):
    wanted = {}
    for t in grid.times:
        x = grid.over("temp", t, -2, 0)
        wanted[t,] = {
            "hour": t.hour, "temp": grid("temp", t), **{f"temp_lag_{k}": grid("temp", t, -k) for k in (1, 2, 24)}, "temp_mean_3h": mean(x) if len(x) == 3 else None,
            "temp_std_3h": stdev(x) if len(x) == 3 else None, "daily_mean_prev": average(grid.over("temp", t - t.hour * HOUR, -24, -1)), "target": grid("temp", t, 24),
        }
    assert_rows(features.hourly_lag_feature_table(grid.frame(spark, "station")), ["time"], wanted)


def test_hourly_context_features(spark, wide):
    wanted = {}
    for t in wide.times:
        midnight, angle, wind = t - t.hour * HOUR, 2 * math.pi * t.hour / 24, math.radians(wide("wdir", t))
        before = wide.over("temp", midnight, -24, -1)
        wanted[t,] = {
            "hour_sin": math.sin(angle), "hour_cos": math.cos(angle), **season(t), "temp": wide("temp", t), "pres": wide("pres", t),
            **{f"{m}_diff_3h": wide.change(m, t, 3) or 0.0 for m in ("temp", "pres")}, "wdir_sin": math.sin(wind), "wdir_cos": math.cos(wind),
            **{f"diff_{m}_{r}": minus(wide(f"{m}_{r}", t), wide(m, t)) for r in ROLES for m in ("temp", "pres")},
            "prev_temp_mean": average(before), "prev_temp_max": max(before, default=None), "prev_temp_min": min(before, default=None),
            "prev_temp_last": before[-1] if before else None, "prev_evening_temp": average(wide.over("temp", midnight, -4, -1)), "target_temp": wide("temp", t, 24),
        }
    assert_rows(features.hourly_context_feature_table(wide.frame(spark, "target")), ["time"], wanted)


def test_next_hour_rain_features(spark, wide):
    wanted = {}
    for t in wide.times:
        hour, month, after = 2 * math.pi * t.hour / 24, 2 * math.pi * t.month / 12, wide("prcp", t, 1)
        wanted[t,] = {
            "hour_sin": math.sin(hour), "hour_cos": math.cos(hour), "month_sin": math.sin(month), "month_cos": math.cos(month),
            **{f"{m}_trend_3h": wide.change(m, t, 3) for m in ("temp", "pres", "rhum")}, "neighbor_rain_sum": float(sum(wide(f"prcp_{r}", t) or 0 for r in ROLES)),
            "prcp_lag_1": wide("prcp", t, -1), "prcp_lag_2": wide("prcp", t, -2), "rhum_pres_ratio": wide("rhum", t) / (wide("pres", t) + 1e-5),
            "rain_next_hour": None if after is None else int(after > 0),
        }
    assert_rows(features.next_hour_rain_feature_table(wide.frame(spark, "target")), ["time"], wanted)


def test_daily_lag_features(spark):
    days = [START.date() + dt.timedelta(days=i) for i in range(14)]
    rng = random.Random(2)
    x = [(d, *(rng.uniform(1, 50) for _ in range(5))) for d in days]
    x[3] = (days[3], None, *x[3][2:])
    d = spark.createDataFrame([("A", *r) for r in x], "station string, date date, temp double, rhum double, pres double, wspd double, prcp double")
    temp = lambda i: x[i][1] if 0 <= i < len(x) else None
    wanted = {}
    for i, row in enumerate(x):
        week = [temp(k) for k in range(i - 6, i + 1)]
        wanted[row[0],] = {
            "temp": temp(i), **{f"temp_lag_{k}": temp(i - k) for k in (1, 2, 3)}, "temp_change": minus(temp(i), temp(i - 1)), "temp_mean_7d": None if None in week else mean(week),
            **dict(zip(("rhum", "pres", "wspd", "prcp"), row[2:])), "month": row[0].month, "target": temp(i + 1),
        }
    assert_rows(features.daily_lag_feature_table(d), ["date"], wanted)


@pytest.fixture(scope="module")
def years():
    """The same three dates in two years, so that the second has a climatology."""
    return Readings(MEASURES, starts=(dt.datetime(2022, 12, 30), dt.datetime(2023, 12, 30)), days=3)


def test_exogenous_tables_of_three_hours(spark, years):
    part = lambda m, t: average(years.over(m, t, 0, 2))
    plain, frozen = {}, {}
    for t in years.times[::3]:
        climate = average([part("temp", u) for u in years.times[::3] if u < t and (u.month, u.day) == (t.month, t.day)])
        back = lambda m, k: part(m, t - 3 * k * HOUR)
        plain[t,] = {
            "temp": part("temp", t), "climatology": climate, **{f"{m}_lag1": back(m, 1) for m in ("pres", "rhum", "cldc")},
            "pres_trend": minus(back("pres", 1), back("pres", 2)), "dew_point_lag1": dew(back("temp", 1), back("rhum", 1)), **season(t),
        }
        is_day = 6 <= t.hour <= 15
        s = t.replace(hour=3) if is_day else t.replace(hour=15) - (24 * HOUR if t.hour < 6 else 0 * HOUR)
        frozen[t,] = {"is_day": int(is_day), "temp": part("temp", t), "climatology": climate, **season(t), "snap_dew_point": dew(years("temp", s), years("rhum", s)), "snap_pres_trend": years.change("pres", s, 12)}
    g = years.frame(spark, "station")
    assert_rows(features.exog_subdaily_table(g), ["bucket_start"], plain)
    assert_rows(features.exog_snapshot_table(g), ["bucket_start"], frozen)


def test_exogenous_table_of_half_days(spark, years):
    wanted = {}
    for t in years.times[6::12]:
        x = lambda m, k, t=t: (sum if m == "prcp" else mean)(v) if (v := years.over(m, t - 12 * k * HOUR, 0, 11)) else None
        earlier = t.replace(year=t.year - 1)
        wanted[t,] = {
            "is_day": int(t.hour == 6), "temp": x("temp", 0), **season(t, 365.25), "climatology": average(years.over("temp", earlier, 0, 11)),
            **{f"{m}_lag1": x(m, 1) for m in ("temp", "pres", "rhum", "cldc", "wspd", "prcp")}, "temp_trend": minus(x("temp", 1), x("temp", 2)),
        }
    assert_rows(features.exog_half_day_table(years.frame(spark, "station")), ["period_start"], wanted)
