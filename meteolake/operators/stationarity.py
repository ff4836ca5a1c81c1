"""Augmented Dickey-Fuller unit-root test per series, as one window and one
grouped aggregate.

For a series y_1..y_n the test regression is

    dy_t = a + g y_(t-1) + sum_(i=1..p) d_i dy_(t-i)

(constant only).  The lag p is chosen from 0..maxlag by least AIC, every
candidate fitted on the same rows (t >= maxlag + 2); the chosen p is then
refitted on all its usable rows (t >= p + 2).  The statistic is the t-ratio
of g and the p-value is MacKinnon's (1994) approximation.

Plan: one lag window per series gives the level and the lagged differences;
grouped aggregates then return, per series, the Gram sums of the common rows
and the few "head" rows (t <= maxlag + 1, at most maxlag of them) that the
refit adds back.  Every candidate and the refit are solved from those in
``mapInPandas`` over the aggregated rows, so the data is read once and no
series' rows meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.operators.models import gram_sums

# MacKinnon (1994) response-surface coefficients for the constant-only test
# with one variable: the statistic range outside which the p-value is 0 or 1,
# the switch point between the two polynomials, and the polynomial
# coefficients (lowest power first) for small and large p-values.
MACKINNON_C_MIN = -18.83
MACKINNON_C_MAX = 2.74
MACKINNON_C_STAR = -1.61
MACKINNON_C_SMALL_P = (2.1659, 1.4412, 0.038269)
MACKINNON_C_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def default_max_lag(n: int) -> int:
    """Schwert's rule 12 (n/100)^(1/4), rounded up and capped so that at least half
    the rows remain for the fit; negative means too few rows."""
    if n <= 0:
        return -1
    return min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)


def adf_test(df: DataFrame, keys: Sequence[str], order_col: str, value: str) -> DataFrame:
    """One row per key: ``adf_stat``, ``p_value``, ``used_lag``, ``n_obs``
    of the test on ``value`` over rows where it is present, in ``order_col``
    order.  Keys with too few rows give nulls."""
    keys = list(keys)
    present = F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))
    all_keys = df.select(*keys).distinct()
    y = df.where(present).select(*keys, order_col, F.col(value).cast("double").alias("_y"))
    w = Window.partitionBy(*keys).orderBy(order_col)
    y = y.select("*", F.row_number().over(w).alias("_t"), F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"))
    # The lag columns are fixed in number: the largest maxlag of any series.
    # The series lengths are known once the window has run, so that table is
    # written (cutting its lineage) and the bound read from it.
    y = y.checkpoint(eager=True)
    n_max = y.agg(F.max("_n")).first()[0] or 0
    big_l = max(default_max_lag(int(n_max)), 0)

    maxlag = F.least(F.ceil(F.lit(12.0) * F.pow(F.col("_n") / F.lit(100.0), F.lit(0.25))).cast("int"), (F.col("_n") / 2).cast("int") - 2)
    lags = [F.lag("_y", i).over(w) for i in range(1, big_l + 3)]
    x = y.select(*keys, "_t", "_n", maxlag.alias("_maxlag"), (F.col("_y") - lags[0]).alias("_dy"), lags[0].alias("_lvl"),
                 *[F.when(F.lit(i) <= maxlag, lags[i - 1] - lags[i]).otherwise(F.lit(0.0)).alias(f"_d{i}") for i in range(1, big_l + 1)])
    cols = ["_one", "_lvl", *[f"_d{i}" for i in range(1, big_l + 1)]]
    # Written once: it feeds two aggregates, and its lag expressions would
    # otherwise be inlined into every filter and product of both.
    x = x.where(F.col("_maxlag") >= 0).checkpoint(eager=True).withColumn("_one", F.lit(1.0))

    common = F.col("_t") >= F.col("_maxlag") + 2
    head = (F.col("_t") >= 2) & ~common

    # Gram sums of the common rows (layout: intercept, level, differences),
    # beside each series' bounded list of head rows.
    sums = gram_sums(x.where(common), keys, cols[1:], "_dy")
    meta = x.groupBy(*keys).agg(
        F.first("_maxlag").alias("_maxlag"),
        F.collect_list(F.when(head, F.struct("_t", "_dy", *cols))).alias("_head"),
    )
    sums = meta.join(sums, keys, "left")

    schema = T.StructType(
        [sums.schema[k] for k in keys]
        + [
            T.StructField("adf_stat", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
            T.StructField("used_lag", T.IntegerType()),
            T.StructField("n_obs", T.LongType()),
        ]
    )
    ncol = len(cols)
    p_bounds = (MACKINNON_C_MIN, MACKINNON_C_MAX, MACKINNON_C_STAR)
    p_polys = (MACKINNON_C_SMALL_P, MACKINNON_C_LARGE_P)

    # Defined inside so it ships with the task by value: executors need only
    # numpy and pandas, not this package.
    def solve(batches):
        import math

        import numpy as np
        import pandas as pd

        def p_value(stat):
            lo, hi, star = p_bounds
            if stat > hi:
                return 1.0
            if stat < lo:
                return 0.0
            coef = p_polys[0] if stat <= star else p_polys[1]
            z = sum(c * stat**i for i, c in enumerate(coef))
            return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))

        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                out = {k: r[k] for k in keys}
                out.update(adf_stat=None, p_value=None, used_lag=None, n_obs=None)
                m = 0 if r["_n"] is None or r["_n"] != r["_n"] else int(r["_n"])
                ml = int(r["_maxlag"])
                g = np.zeros((ncol, ncol))
                for i in range(ncol):
                    for j in range(i, ncol):
                        g[i, j] = g[j, i] = 0.0 if m == 0 else r[f"_g_{i}_{j}"]
                xy = np.array([0.0 if m == 0 else r[f"_xy_{i}"] for i in range(ncol)], dtype=float)
                yy = 0.0 if m == 0 else float(r["_yy"])

                def fit(gm, b, yyv, k, nobs):
                    a = gm[:k, :k]
                    if nobs <= k or np.linalg.matrix_rank(a) < k:
                        return None
                    inv = np.linalg.inv(a)
                    coef = inv @ b[:k]
                    sse = max(yyv - coef @ b[:k], 0.0)
                    return coef, sse, inv

                best = None
                for p in range(ml + 1):
                    k = 2 + p
                    f = fit(g, xy, yy, k, m)
                    if f is None:
                        continue
                    sse = f[1]
                    if sse <= 0:
                        continue
                    aic = m * (math.log(2 * math.pi * sse / m) + 1) + 2 * k
                    if best is None or aic < best[0]:
                        best = (aic, p)
                if best is not None:
                    p = best[1]
                    k = 2 + p
                    gp, xyp, yyp, nobs = g.copy(), xy.copy(), yy, m
                    for h in ([] if r["_head"] is None else r["_head"]):
                        if h["_t"] >= p + 2:
                            v = np.array([h[c] if h[c] is not None else 0.0 for c in cols], dtype=float)
                            v[k:] = 0.0
                            gp += np.outer(v, v)
                            xyp += v * h["_dy"]
                            yyp += h["_dy"] ** 2
                            nobs += 1
                    f = fit(gp, xyp, yyp, k, nobs)
                    if f is not None:
                        coef, sse, inv = f
                        se = math.sqrt(max(sse / (nobs - k) * inv[1, 1], 0.0))
                        if se > 0:
                            stat = float(coef[1] / se)
                            out.update(adf_stat=stat, p_value=p_value(stat), used_lag=p, n_obs=nobs)
                rows.append(out)
            yield pd.DataFrame(rows, columns=[*keys, "adf_stat", "p_value", "used_lag", "n_obs"]).astype(
                {"used_lag": "Int32", "n_obs": "Int64"}
            )

    res = sums.mapInPandas(solve, schema)
    return all_keys.join(res, keys, "left")
