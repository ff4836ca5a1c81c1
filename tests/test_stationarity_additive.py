"""The Dickey-Fuller test against a direct least-squares computation, and the
additive model on series built here with a known trend and yearly cycle."""

import datetime as dt
import math

import numpy as np
import pytest
from meteolake.operators.stationarity import adf_test


def _brute_adf(y):
    n = len(y)
    ml = min(int(math.ceil(12 * (n / 100) ** 0.25)), n // 2 - 2)
    dy = np.diff(y)

    def design(p, start):
        rows = range(start, len(dy))
        x = np.array([[1.0, y[j]] + [dy[j - i] for i in range(1, p + 1)] for j in rows])
        return x, dy[start:]

    best = None
    for p in range(ml + 1):
        x, z = design(p, ml)
        b, *_ = np.linalg.lstsq(x, z, rcond=None)
        e = z - x @ b
        m = len(z)
        aic = m * (math.log(2 * math.pi * (e @ e) / m) + 1) + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    x, z = design(p, p)
    b, *_ = np.linalg.lstsq(x, z, rcond=None)
    e = z - x @ b
    se = math.sqrt((e @ e) / (len(z) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])
    return b[1] / se, p, len(z)


def test_adf_matches_direct_fit(spark):
    rng = np.random.default_rng(7)
    walk = np.cumsum(rng.normal(size=300))
    ar = np.zeros(260)
    for i in range(1, 260):
        ar[i] = 0.5 * ar[i - 1] + rng.normal()
    start = dt.date(2020, 1, 1)
    rows = [("walk", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(walk)]
    rows += [("ar", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(ar)]
    # Odd rows: a missing reading inside a series (skipped, not zero) and a
    # station with too few readings.
    rows += [("ar", start + dt.timedelta(days=400), None), ("short", start, 1.0), ("short", start + dt.timedelta(days=1), 2.0)]
    df = spark.createDataFrame(rows, "station string, date date, temp double")
    got = {r["station"]: r for r in adf_test(df, ["station"], "date", "temp").collect()}
    assert set(got) == {"walk", "ar", "short"}
    assert got["short"]["adf_stat"] is None and got["short"]["p_value"] is None
    for name, series in (("walk", walk), ("ar", ar)):
        stat, p, n = _brute_adf(series)
        assert got[name]["used_lag"] == p
        assert got[name]["n_obs"] == n
        assert got[name]["adf_stat"] == pytest.approx(stat, rel=1e-8)
    assert got["ar"]["p_value"] < 0.01
    assert got["walk"]["p_value"] > got["ar"]["p_value"]
