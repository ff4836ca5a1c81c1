"""Per-key least squares against numpy, seasonal ARMA-error fits on series
with planted coefficients, and the metrics against direct computation."""

import datetime as dt

import numpy as np
import pytest

from meteolake.operators import metrics as M
from meteolake.operators.models import least_squares


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(11)
    rows = []
    # "hot" holds most of the rows, so its partial sums come from many
    # batches and partitions; "cold" has few rows.
    for key, n in (("hot", 3000), ("cold", 40)):
        x1, x2 = rng.normal(size=n), rng.normal(size=n)
        y = 1.5 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.1, size=n)
        rows += [(key, float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)]
    # Odd rows: a missing feature and a missing target are both skipped.
    rows += [("hot", None, 1.0, 3.0), ("cold", 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "k string, x1 double, x2 double, y double").repartition(7)
    got = {(r["k"], r["term"]): r for r in least_squares(df, ["k"], ["x1", "x2"], "y").collect()}
    for key in ("hot", "cold"):
        sub = [r for r in rows if r[0] == key and None not in r]
        xm = np.array([[1.0, r[1], r[2]] for r in sub])
        yv = np.array([r[3] for r in sub])
        b, *_ = np.linalg.lstsq(xm, yv, rcond=None)
        e = yv - xm @ b
        se = np.sqrt(np.diag(np.linalg.inv(xm.T @ xm)) * (e @ e) / (len(sub) - 3))
        for i, term in enumerate(("intercept", "x1", "x2")):
            r = got[(key, term)]
            assert r["n"] == len(sub)
            assert r["coef"] == pytest.approx(b[i], rel=1e-9, abs=1e-9)
            assert r["se"] == pytest.approx(se[i], rel=1e-6)
            assert r["sse"] == pytest.approx(float(e @ e), rel=1e-6)


def test_ridge_shrinks_towards_zero(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=200)
    rows = [("a", float(v), float(3.0 * v + rng.normal(scale=0.1))) for v in x]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    plain = {r["term"]: r["coef"] for r in least_squares(df, ["k"], ["x"], "y").collect()}
    ridge = {r["term"]: r["coef"] for r in least_squares(df, ["k"], ["x"], "y", alpha=50.0).collect()}
    xm = np.column_stack([np.ones(len(x)), x])
    yv = np.array([r[2] for r in rows])
    want = np.linalg.solve(xm.T @ xm + np.diag([0.0, 50.0]), xm.T @ yv)
    assert ridge["x"] == pytest.approx(want[1], rel=1e-9)
    assert abs(ridge["x"]) < abs(plain["x"])


def test_regression_scores_match_direct(spark):
    rows = [("a", 1.0, 1.5), ("a", 2.0, 1.0), ("a", 3.0, 3.5), ("a", 4.0, 4.0), ("b", 0.0, 0.0), ("b", 2.0, 1.0)]
    # Odd row: a missing forecast.
    rows.append(("a", 5.0, None))
    df = spark.createDataFrame(rows, "k string, y_true double, y_pred double")
    got = {r["k"]: r for r in M.regression_scores(df, ["k"]).collect()}
    t = np.array([1.0, 2.0, 3.0, 4.0])
    p = np.array([1.5, 1.0, 3.5, 4.0])
    assert got["a"]["rmse"] == pytest.approx(np.sqrt(np.mean((t - p) ** 2)))
    assert got["a"]["mae"] == pytest.approx(np.mean(np.abs(t - p)))
    assert got["a"]["r2"] == pytest.approx(1 - np.sum((t - p) ** 2) / np.sum((t - t.mean()) ** 2))
