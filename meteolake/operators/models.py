"""Model fitting as Spark jobs.

* Linear models fit per series from Gram sums: one grouped aggregate of
  ``x_i x_j`` and ``x_i y`` (partial aggregation before the shuffle), then a
  small ``(p+1) x (p+1)`` solve per series in ``mapInPandas`` over the
  aggregated rows.  No series' rows ever meet in one task.
* Tree ensembles use MLlib's distributed learners on one pooled model.
* AdaBoost (SAMME) grows its trees on cached blocks of binned rows, one short
  job for each level of a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENTINEL = -9999.0


# ------------------------------------------------------------ linear models


def gram_sums(df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str, intercept: bool = True) -> DataFrame:
    """Per key: row count and the upper triangle of X'X, X'y and y'y over
    rows where every feature and the target are present.

    Each Arrow batch is reduced to one partial Gram per key with numpy; the
    partials are added up by a grouped sum over (key, entry), which Spark
    combines map-side before the shuffle, so a key with most of the rows
    never meets in one task.  Output columns: keys, ``_n``, ``_yy``,
    ``_xy_<i>`` and ``_g_<i>_<j>`` (i <= j; index 0 is the intercept when
    fitted)."""
    keys = list(keys)
    features = list(features)
    p = len(features) + (1 if intercept else 0)
    names = ["_n", "_yy", *[f"_xy_{i}" for i in range(p)], *[f"_g_{i}_{j}" for i in range(p) for j in range(i, p)]]
    x = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features], F.col(target).cast("double").alias("_y"))
    x = x.dropna(subset=[*features, "_y"])
    schema = T.StructType([x.schema[k] for k in keys] + [T.StructField("_vec", T.ArrayType(T.DoubleType()))])

    # Defined inside so it ships with the task by value: executors need only
    # numpy and pandas, not this package.
    def partial(batches):
        import numpy as np
        import pandas as pd

        upper = np.triu_indices(p)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            xm = pdf[features].to_numpy(dtype=float)
            if intercept:
                xm = np.column_stack([np.ones(len(pdf)), xm])
            yv = pdf["_y"].to_numpy(dtype=float)
            out_keys, vecs = [], []
            for k, idx in pdf.groupby(keys, sort=False, dropna=False).indices.items():
                xi, yi = xm[idx], yv[idx]
                g = xi.T @ xi
                vecs.append(np.concatenate([[float(len(idx)), float(yi @ yi)], xi.T @ yi, g[upper]]).tolist())
                out_keys.append(k if isinstance(k, tuple) else (k,))
            res = pd.DataFrame(out_keys, columns=keys)
            res["_vec"] = vecs
            yield res

    part = x.mapInPandas(partial, schema)
    cells = part.select(*keys, F.posexplode("_vec").alias("_i", "_v")).groupBy(*keys, "_i").agg(F.sum("_v").alias("_v"))
    packed = cells.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_v"))).alias("_s"))
    return packed.select(
        *keys,
        F.col("_s")[0]["_v"].cast("long").alias("_n"),
        *[F.col("_s")[i]["_v"].alias(n) for i, n in enumerate(names) if i > 0],
    )


def solve_gram(
    sums: DataFrame,
    keys: Sequence[str],
    terms: Sequence[str],
    alpha: float = 0.0,
    penalize_first: bool = False,
    min_norm: bool = False,
) -> DataFrame:
    """Solve ``(X'X + alpha I) b = X'y`` per key from ``gram_sums``.  The
    first term (the intercept) is not penalised unless asked.  A singular
    system gives null coefficients, or with ``min_norm`` the minimum-norm
    least-squares solution (whose fitted values are the unique least-squares
    fit).  Output: keys, term, coef, n, sse, se (standard error)."""
    key_fields = [sums.schema[k] for k in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("term", T.StringType()),
            T.StructField("coef", T.DoubleType()),
            T.StructField("n", T.LongType()),
            T.StructField("sse", T.DoubleType()),
            T.StructField("se", T.DoubleType()),
        ]
    )
    terms = list(terms)
    keys = list(keys)

    # Defined inside so it ships with the task by value: executors need only
    # numpy and pandas, not this package.
    def solve(batches):
        import numpy as np
        import pandas as pd

        p = len(terms)
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                g = np.zeros((p, p))
                for i in range(p):
                    for j in range(i, p):
                        g[i, j] = g[j, i] = r[f"_g_{i}_{j}"]
                b = np.array([r[f"_xy_{i}"] for i in range(p)], dtype=float)
                a = g.copy()
                for i in range(p):
                    if i > 0 or penalize_first:
                        a[i, i] += alpha
                coef, sse, se = [None] * p, None, [None] * p
                ok = np.all(np.isfinite(a)) and r["_n"] > 0
                full = ok and np.linalg.matrix_rank(a) == p
                if full or (ok and min_norm):
                    inv = np.linalg.inv(a) if full else np.linalg.pinv(a)
                    sol = inv @ b
                    coef = [float(v) for v in sol]
                    sse = max(float(r["_yy"] - 2 * sol @ b + sol @ g @ sol), 0.0)
                    dof = r["_n"] - np.linalg.matrix_rank(a)
                    if dof > 0:
                        se = [float(np.sqrt(max(sse / dof * inv[i, i], 0.0))) for i in range(p)]
                for t, c, e in zip(terms, coef, se):
                    rows.append({**{k: r[k] for k in keys}, "term": t, "coef": c, "n": int(r["_n"]), "sse": sse, "se": e})
            yield pd.DataFrame(rows, columns=[*keys, "term", "coef", "n", "sse", "se"])

    return sums.mapInPandas(solve, schema)


def least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    alpha: float = 0.0,
    min_norm: bool = False,
    intercept: bool = True,
) -> DataFrame:
    """Per-key least squares (ridge with ``alpha`` > 0); terms are
    ``intercept`` (when fitted) and the feature names."""
    sums = gram_sums(df, keys, features, target, intercept=intercept)
    terms = (["intercept"] if intercept else []) + list(features)
    return solve_gram(sums, keys, terms, alpha, penalize_first=not intercept, min_norm=min_norm)


def coefficient_columns(coefs: DataFrame, keys: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """One row per key with a ``b_<term>`` column per term."""
    return coefs.groupBy(*keys).pivot("term", list(terms)).agg(F.first("coef")).select(
        *keys, *[F.col(t).alias(f"b_{t}") for t in terms]
    )


def linear_prediction(features: Sequence[str], intercept: str | None = "b_intercept"):
    pred = F.col(intercept) if intercept else F.lit(0.0)
    for f in features:
        pred = pred + F.col(f"b_{f}") * F.col(f)
    return pred


# ------------------------------------------------------------ tree models


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Assemble numeric features into a vector; missing values become a
    sentinel far below every measure, so trees can split them off."""
    x = df.fillna(SENTINEL, subset=list(features))
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(x)


def positive_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]
