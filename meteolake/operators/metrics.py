"""Forecast and classifier scores as single-pass grouped aggregates.

No metric collects rows to the driver or pairs rows with each other: the
ROC area uses counts per distinct score and a running sum, the threshold
sweep evaluates every threshold inside one aggregation, and the residual
histogram counts every bin in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.scalars import normal_quantile


def regression_scores(df: DataFrame, keys: Sequence[str], y_true: str = "y_true", y_pred: str = "y_pred") -> DataFrame:
    """n, RMSE, MAE and R^2 = 1 - SSE / SST per group (R^2 null when SST is
    0), over rows with both a truth and a forecast.  SST is n times the
    population variance, so one pass suffices."""
    err = F.col(y_true) - F.col(y_pred)
    scored = df.where(F.col(y_true).isNotNull() & F.col(y_pred).isNotNull() & ~F.isnan(F.col(y_true).cast("double")) & ~F.isnan(F.col(y_pred).cast("double")))
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y_true) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *keys,
        "n",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def confusion_counts(df: DataFrame, keys: Sequence[str], score: str, label: str = "y_true", threshold: float = 0.5, strict: bool = True) -> DataFrame:
    """TN, FP, FN, TP per group; predicted positive when the score is above
    (``strict``) or at least the threshold."""
    pred = F.col(score) > threshold if strict else F.col(score) >= threshold
    y = F.col(label) == 1
    return df.groupBy(*keys).agg(
        F.count_if(~pred & ~y).cast("long").alias("tn"),
        F.count_if(pred & ~y).cast("long").alias("fp"),
        F.count_if(~pred & y).cast("long").alias("fn"),
        F.count_if(pred & y).cast("long").alias("tp"),
    )


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per class precision, recall, F1 (0 when undefined) and support, plus
    accuracy, macro and weighted averages, from confusion counts."""

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    x = counts.select(
        *keys,
        p0.alias("p0"), r0.alias("r0"), (tn + fp).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), (tp + fn).alias("s1"),
        ratio(tp + tn, tn + fp + fn + tp).alias("acc"),
    )
    x = x.withColumn("f0", ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
    x = x.withColumn("f1", ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
    total = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    rows = F.array(
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"), ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wavg("p0", "p1").alias("precision"), wavg("r0", "r1").alias("recall"), wavg("f0", "f1").alias("f1"), total.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.col("acc").alias("precision"), F.col("acc").alias("recall"), F.col("acc").alias("f1"), total.alias("support")),
    )
    out = x.select(*keys, F.explode(rows).alias("r"))
    return out.select(*keys, "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support"))


def roc_auc(df: DataFrame, keys: Sequence[str], score: str, label: str = "y_true") -> DataFrame:
    """Area under the ROC curve (Mann-Whitney, ties count half) from counts
    per distinct score and a running count of lower-scored negatives."""
    c = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    w = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    agg = c.groupBy(*keys).agg(
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"),
    )
    return agg.select(
        *keys, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def threshold_sweep(df: DataFrame, keys: Sequence[str], score: str, label: str = "y_true", steps: int = 100) -> DataFrame:
    """False positives and negatives at thresholds 1/steps .. (steps-1)/steps
    with ``score >= t``: every threshold is a conditional count inside one
    aggregation."""
    s, y = F.col(score), F.col(label)
    aggs = []
    for i in range(1, steps):
        t = i / steps
        aggs.append(F.struct(F.lit(t).alias("threshold"), F.count_if((s >= t) & (y == 0)).cast("long").alias("fp"), F.count_if((s < t) & (y == 1)).cast("long").alias("fn")).alias(f"t{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, F.explode(F.array(*[F.col(f"t{i}") for i in range(1, steps)])).alias("r"))
    return long.select(*keys, "r.threshold", "r.fp", "r.fn")


def residual_histogram(df: DataFrame, keys: Sequence[str], residual: str, low: float = -4.0, high: float = 4.0, width: float = 0.5) -> DataFrame:
    """Histogram of standardised residuals (population deviation), values
    beyond the ends clamped into the end bins; empty bins appear with 0."""
    w = Window.partitionBy(*keys)
    e = F.col(residual)
    x = df.select(*keys, e.alias("_e"), F.avg(e).over(w).alias("_m"), F.stddev_pop(e).over(w).alias("_s"))
    x = x.where(F.col("_s") > 0).withColumn("_z", (F.col("_e") - F.col("_m")) / F.col("_s"))
    nbins = int(round((high - low) / width))
    b = F.least(F.greatest(F.floor((F.col("_z") - low) / width), F.lit(0)), F.lit(nbins - 1))
    x = x.withColumn("_b", b)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col("_b") == i).alias(f"b{i}") for i in range(nbins)]
    wide = x.groupBy(*keys).agg(*aggs)
    bins = F.array(*[F.struct(F.lit(low + i * width).alias("bin_low"), F.col(f"b{i}").cast("long").alias("n")) for i in range(nbins)])
    long = wide.select(*keys, "_n", F.explode(bins).alias("r"))
    return long.select(*keys, "r.bin_low", "r.n", (F.col("r.n") / (F.col("_n") * width)).alias("density"))


def normal_points(df: DataFrame, keys: Sequence[str], residual: str, order: Sequence[str]) -> DataFrame:
    """Points of a normal quantile plot: each key's standardised residuals in
    ascending order (equal ones by ``order``) as ``sample``, beside the normal
    quantile at rank / (n + 1) as ``theoretical``.  Keys whose residuals don't
    vary have none."""
    whole = Window.partitionBy(*keys)
    e = F.col(residual)
    x = df.where(e.isNotNull()).select(*keys, *order, e.alias("_e"))
    x = x.withColumns({"_n": F.count("*").over(whole), "_m": F.avg("_e").over(whole), "_s": F.stddev_pop("_e").over(whole)}).where("_s > 0")
    x = x.withColumn("rank", F.row_number().over(whole.orderBy("_e", *order)).cast("long"))
    return x.select(*keys, "rank", ((F.col("_e") - F.col("_m")) / F.col("_s")).alias("sample"), normal_quantile(F.col("rank") / (F.col("_n") + 1)).alias("theoretical"))


def autocorrelation(df: DataFrame, keys: Sequence[str], order: str, value: str, max_lag: int = 10) -> DataFrame:
    """Sample autocorrelation at lags 1..max_lag over rows in ``order``:
    sum of centred lag products over the total sum of squares.  Lags must be
    below the row count; null when the sum of squares is 0."""
    whole = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(order)
    x = df.select(*keys, order, (F.col(value) - F.avg(value).over(whole)).alias("_d"))
    x = x.select(*keys, "_d", *[F.lead("_d", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(F.col("_d") * F.col("_d")).alias("_ss")]
    aggs += [F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_p{k}") for k in range(1, max_lag + 1)]
    wide = x.groupBy(*keys).agg(*aggs)
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_p{k}").alias("p")) for k in range(1, max_lag + 1)])
    long = wide.select(*keys, "_n", "_ss", F.explode(lags).alias("r")).where(F.col("r.lag") < F.col("_n"))
    return long.select(*keys, "r.lag", F.when(F.col("_ss") != 0, F.col("r.p") / F.col("_ss")).alias("acf"))
