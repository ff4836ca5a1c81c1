"""Model jobs: per-station linear models, pooled tree ensembles for
temperature and rain, their scores and explanations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.config import job_output
from meteolake.operators import metrics as M
from meteolake.operators.adaboost import AdaBoostModel, fit_adaboost
from meteolake.operators.boosting import BoostedTrees, fit_with_patience
from meteolake.operators.models import (
    assemble,
    coefficient_columns,
    least_squares,
    linear_prediction,
    positive_probability,
)
from meteolake.operators.splits import last_rows_split, three_way_split
from meteolake.plans import features as X
from meteolake.plans.baselines import SEED
from meteolake.plans.inputs import combined, daily, filled_grid, rain_era

# ------------------------------------------------------------- linear models

LINEAR_TERMS = ("temp", "temp_lag_1", "temp_lag_2", "rhum", "pres", "wspd")
RIDGE_TERMS = ("temp_mean", "temp_min", "temp_max", "temp_std", "rhum_mean", "pres_mean", "wspd_mean", "prcp_sum", "pres_last", "doy_sin", "doy_cos")


def all_terms(rows: DataFrame, coefs: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row per station and term; the coefficient is null for stations without a fit."""
    full = rows.select("station").distinct().withColumn("term", F.explode(F.array(*map(F.lit, ["intercept", *terms]))))
    return full.join(coefs.select("station", "term", "coef"), ["station", "term"], "left")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station least squares of tomorrow's temperature on today's
    readings and two lags, fitted on all but the last 365 rows."""
    d = X.daily_lag_feature_table(daily(spark, data_dir)).withColumn("split", last_rows_split(["station"], "date", 365))
    coefs = least_squares(d.where(F.col("split") == "train"), ["station"], LINEAR_TERMS, "target")
    return all_terms(d, coefs, LINEAR_TERMS)


def ridge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    d = X.daily_summary_feature_table(filled_grid(spark, data_dir)).withColumn("split", last_rows_split(["station"], "date", 365))
    train = d.where(F.col("split") == "train")
    w = Window.partitionBy("station")
    z = train
    for c in RIDGE_TERMS:
        sd = F.stddev_pop(c).over(w)
        z = z.withColumn(c, F.when(sd > 0, (F.col(c) - F.avg(c).over(w)) / sd).otherwise(F.lit(0.0)))
    return all_terms(d, least_squares(z, ["station"], RIDGE_TERMS, "target", alpha=1.0), RIDGE_TERMS)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station ridge (penalty 1.0, intercept free) on standardised daily
    summary features; slopes on the standardised scale."""
    return ridge_table(spark, data_dir)


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten ridge terms with the largest absolute coefficient."""
    r = ridge_table(spark, data_dir).where(F.col("term") != "intercept")
    bad = r.groupBy("station").agg(F.count_if(F.col("coef").isNull()).alias("_nulls"))
    r = r.join(bad.where("_nulls = 0"), "station", "left_semi")
    w = Window.partitionBy("station").orderBy(F.abs("coef").desc(), F.col("term"))
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("station", "rank", "term", "coef")


FUTURE_TERMS = ("temp", "temp_lag_1", "temp_lag_2", "temp_lag_24")


def forecast_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station least squares of the temperature 24 hours ahead, applied
    to each station's last 24 hours with all features, stamped t + 24 h.

    The 3-hour mean is an exact combination of the current value and the two
    lags, so it adds nothing to the fit and is only required to be there.  A
    station without a unique fit gives no rows."""
    from meteolake.operators.features import at_offset, full_trailing, with_hour_index
    from meteolake.plans.repair import impute_by_rules

    g = with_hour_index(impute_by_rules(spark, data_dir))
    keys = ["station"]
    m3, _ = full_trailing("temp", 3, keys, include_current=True)
    x = g.select(
        "station", "time", "temp",
        at_offset("temp", -1, keys).alias("temp_lag_1"),
        at_offset("temp", -2, keys).alias("temp_lag_2"),
        at_offset("temp", -24, keys).alias("temp_lag_24"),
        m3.alias("temp_mean_3h"),
        at_offset("temp", 24, keys).alias("target"),
    )
    coefs = least_squares(x.dropna(subset=["temp_mean_3h"]), keys, FUTURE_TERMS, "target")
    ok = coefs.groupBy("station").agg(F.count_if(F.col("coef").isNull()).alias("_nulls")).where("_nulls = 0")
    wide = coefficient_columns(coefs.join(ok, "station", "left_semi"), keys, ["intercept", *FUTURE_TERMS])
    full = x.dropna(subset=[*FUTURE_TERMS, "temp_mean_3h"])
    w = Window.partitionBy("station").orderBy(F.col("time").desc())
    last = full.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 24)
    out = last.join(wide, "station")
    return out.select(
        "station",
        (F.col("time") + F.make_dt_interval(F.lit(0), F.lit(24))).alias("time"),
        linear_prediction(FUTURE_TERMS).alias("forecast"),
    )


# ------------------------------------------------------- temperature trees

SNAPSHOT_TERMS = ("temp_now", "pres_now", "rhum_now", "wspd_now", "cldc_now", "prcp_now", "pres_trend_3h", "temp_trend_1h", "temp_trend_3h", "dew_point", "doy_sin", "doy_cos", "month")


def daily_forest(d: DataFrame) -> DataFrame:
    """Forest forecasts of the test rows of the daily lag features ``d``."""
    a = assemble(d, daily_lag_terms(d))
    model = RandomForestRegressor(
        numTrees=100, maxDepth=10, featureSubsetStrategy="all", labelCol="target", seed=SEED
    ).fit(a.where(F.col("split") != "test"))
    return _daily_out(model.transform(a))


def daily_lag_terms(d: DataFrame) -> list[str]:
    return [c for c in d.columns if c not in ("station", "date", "target", "split")]


def _daily_out(pred: DataFrame) -> DataFrame:
    return pred.where(F.col("split") == "test").select("station", "date", F.col("target").alias("y_true"), F.col("prediction").alias("y_pred"))


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees of depth 10 for tomorrow's daily temperature, one forest
    over all stations, scored on each station's last 365 rows."""
    return daily_forest(X.daily_lag_feature_table(daily(spark, data_dir)).withColumn("split", last_rows_split(["station"], "date", 365)))


def daily_linear(d: DataFrame) -> DataFrame:
    """Least-squares forecasts of the test rows of the daily lag features ``d``, null at stations without a fit."""
    coefs = least_squares(d.where(F.col("split") != "test"), ["station"], LINEAR_TERMS, "target")
    wide = coefficient_columns(coefs, ["station"], ["intercept", *LINEAR_TERMS])
    return _daily_out(d.join(wide, "station", "left").withColumn("prediction", linear_prediction(LINEAR_TERMS)))


def daily_boosted(d: DataFrame) -> DataFrame:
    """Boosted forecasts of the test rows of the daily lag features ``d``: one
    model over all stations, which stops on the validation rows."""
    a = assemble(d, daily_lag_terms(d))
    learner = BoostedTrees(trees=1000, rate=0.01, depth=5, seed=SEED)
    model = fit_with_patience(learner, a.where(F.col("split") == "fit"), a.where(F.col("split") == "validation"), patience=50)
    return _daily_out(a.withColumn("prediction", F.lit(None).cast("double")) if model is None else model.transform(a))


def temperature_day_ahead_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every target's temperature 24 hours ahead for each hour of its
    last year, by one boosted model over all targets: up to 4000 trees of depth
    8, which stop after 100 without a lower error on the last tenth of the
    training rows.  Scores per target and feature importances are written.
    Forecasts are null if no target has rows to train on."""
    path = job_output(spark, "temperature_day_ahead_hourly")
    X.hourly_context_features(spark, data_dir).write.parquet(f"{path}/features")
    d = three_way_split(spark.read.parquet(f"{path}/features"), ["target"], "time", 8760)
    terms = [c for c in d.columns if c not in ("target", "time", "target_temp", "split")]
    a = assemble(d, terms)
    learner = BoostedTrees(trees=4000, rate=0.02, depth=8, row_share=0.7, column_share=0.7, target="target_temp", seed=SEED)
    model = fit_with_patience(learner, a.where(F.col("split") == "fit"), a.where(F.col("split") == "validation"), patience=100)
    test = a.where(F.col("split") == "test")
    test = test.withColumn("prediction", F.lit(None).cast("double")) if model is None else model.transform(test)
    hour_forecast = (F.col("time") + F.make_dt_interval(F.lit(1))).alias("time")
    test.select("target", hour_forecast, F.col("target_temp").alias("y_true"), F.col("prediction").alias("y_pred")).write.parquet(f"{path}/forecasts")
    out = spark.read.parquet(f"{path}/forecasts")
    M.regression_scores(out, ["target"]).write.parquet(f"{path}/metrics")
    _importances(spark, {"all": model}, terms).drop("period").write.parquet(f"{path}/importances")
    return out


def _shared_cutoff_split(df: DataFrame, date: str = "date", test_days: int = 365, fit_fraction: float = 0.9) -> DataFrame:
    """Test after the latest date minus ``test_days`` (one cutoff for all
    stations); of earlier rows, those after the ``fit_fraction`` quantile of
    their dates validate.  Both cutoffs are single aggregated values."""
    last = df.agg(F.max(date)).first()[0]
    if last is None:
        return df.withColumn("split", F.lit("test"))
    cutoff = F.date_sub(F.lit(last), test_days)
    train = df.where(F.col(date) <= cutoff)
    q = train.agg(F.percentile_approx(F.unix_date(date), fit_fraction, 100000)).first()[0]
    split = F.when(F.col(date) > cutoff, "test")
    if q is not None:
        split = split.when(F.unix_date(date) > F.lit(q), "validation")
    return df.withColumn("split", split.otherwise("fit"))


def boosted_temperature(df: DataFrame, feats, keys=("station", "date", "period"), target: str = "target"):
    """Per period a boosted-tree model (up to 1500 trees, learning rate 0.02,
    depth 5, row and column sampling 0.8) that stops after 50 trees without a
    lower error on the validation rows.  Returns test predictions and the
    models by period; without rows to fit, the mean training target stands in."""
    a = assemble(_shared_cutoff_split(df), list(feats))
    learner = BoostedTrees(trees=1500, rate=0.02, depth=5, row_share=0.8, column_share=0.8, target=target, seed=SEED)

    def forecast(period: str):
        part = a.where(F.col("period") == period)
        split = F.col("split")
        model = fit_with_patience(learner, part.where(split == "fit"), part.where(split == "validation"), patience=50)
        test = part.where(split == "test")
        if model is None:
            mean = part.where(split != "test").agg(F.avg(target)).first()[0]
            return test.withColumn("prediction", F.lit(mean).cast("double")), None
        return model.transform(test), model

    with ThreadPool(2) as pool:  # a tree is many short Spark jobs, so two models at a time leave fewer cores idle
        (day, day_model), (night, night_model) = pool.map(inheritable_thread_target(a.sparkSession)(forecast), ("day", "night"))
    preds = day.unionByName(night).select(*keys, F.col(target).alias("y_true"), F.col("prediction").alias("y_pred"))
    return preds, {"day": day_model, "night": night_model}


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and night boosted-tree models on snapshot features."""
    preds, _ = boosted_temperature(X.snapshot_feature_table(filled_grid(spark, data_dir)), SNAPSHOT_TERMS)
    return preds


def _importances(spark: SparkSession, models: dict, feats) -> DataFrame:
    """Importance of every feature by period; equal shares if no tree splits."""
    rows = []
    for period, model in models.items():
        imp = [1.0] * len(feats) if model is None else model.featureImportances.toArray().tolist()
        total = sum(imp)
        rows += [(period, f, v / total if total else 1 / len(feats)) for f, v in zip(feats, imp)]
    return spark.createDataFrame(rows, "period string, feature string, importance double")


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised feature importance of the day and night models."""
    _, models = boosted_temperature(X.snapshot_feature_table(filled_grid(spark, data_dir)), SNAPSHOT_TERMS)
    return _importances(spark, models, SNAPSHOT_TERMS)


def temperature_boosted_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted temperature job over the snapshot, lag and spatial
    feature sets: feature tables, forecasts, metrics and importances are
    written; the forecasts are returned."""
    path = job_output(spark, "temperature_boosted_day_night")
    g = filled_grid(spark, data_dir)
    sets = {
        "snapshot": X.snapshot_feature_table(g),
        "lag": X.lag_feature_table(g),
        "spatial": X.spatial_feature_table(combined(spark, data_dir)).withColumnRenamed("target", "station").withColumnRenamed("target_temp", "target"),
    }
    for name, table in sets.items():
        table.write.parquet(f"{path}/features/{name}")

    def forecast(name: str) -> DataFrame:
        t = spark.read.parquet(f"{path}/features/{name}")
        feats = [c for c in t.columns if c not in ("station", "date", "period", "target")]
        preds, models = boosted_temperature(t, feats)
        _importances(spark, models, feats).write.parquet(f"{path}/importances/{name}")
        return preds.withColumn("feature_set", F.lit(name))

    with ThreadPool(len(sets)) as pool:  # short jobs of one set's models fill the waits of another's
        parts = pool.map(inheritable_thread_target(spark)(forecast), sets)
    out = reduce(DataFrame.unionByName, parts)
    cols = ["feature_set", "station", "date", "period", "y_true", "y_pred"]
    out.select(*cols).write.parquet(f"{path}/forecasts")
    f = spark.read.parquet(f"{path}/forecasts")
    M.regression_scores(f, ["feature_set", "station", "period"]).write.parquet(f"{path}/metrics")
    return f


# ------------------------------------------------------------------ rain

RAIN_TERMS = ("prcp", "temp", "pres", "rhum", "wspd", "doy_sin", "doy_cos", "rain_today", "month", "day_of_year")


def rain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain rows split into train and test.  They are written and read
    back, as learners pass over them many times."""
    path = job_output(spark, "rain_split")
    d = X.rain_daily_feature_table(rain_era(combined(spark, data_dir)))
    d.withColumn("split", last_rows_split(["target"], "date", 365)).write.parquet(path)
    return assemble(spark.read.parquet(path), RAIN_TERMS).withColumn("label", F.col("rain_tomorrow").cast("double"))


def _rain_out(pred: DataFrame) -> DataFrame:
    return pred.select("target", "date", F.col("rain_tomorrow").alias("y_true"), positive_probability().alias("prob"))


def share_forecast(train: DataFrame, test: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    """Forecast for test rows when no model can be trained: the share of rain
    in the training rows, or 0.5 without any."""
    share = train.agg(F.avg("label")).first()[0]
    return test.select(*keys, F.col(label).alias("y_true"), F.lit(0.5 if share is None else float(share)).alias("prob"))


def rain_share(a: DataFrame) -> DataFrame:
    return share_forecast(a.where(F.col("split") == "train"), a.where(F.col("split") == "test"), "rain_tomorrow", ["target", "date"])


def boosted_rain_model(a: DataFrame):
    return GBTClassifier(
        maxIter=300, stepSize=0.05, maxDepth=4, subsamplingRate=0.8, featureSubsetStrategy="0.8", lossType="logistic", seed=SEED
    ).fit(a.where(F.col("split") == "train"))


def forest_rain_model(a: DataFrame):
    return RandomForestClassifier(
        numTrees=500, maxDepth=10, minInstancesPerNode=10, featureSubsetStrategy="sqrt", seed=SEED
    ).fit(a.where(F.col("split") == "train"))


def rain_models(a: DataFrame) -> dict:
    """The three models of rain tomorrow, by name."""
    return {"boosted": boosted_rain_model(a), "random_forest": forest_rain_model(a), "adaboost": adaboost_rain_model(a)}


def _trainable(a: DataFrame) -> bool:
    """A classifier needs training rows of both classes."""
    r = a.where(F.col("split") == "train").agg(F.countDistinct("label").alias("k")).first()
    return r is not None and r["k"] == 2


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree probability of rain tomorrow (300 trees, rate 0.05,
    depth 4, sampling 0.8), one model over all targets.  Without training
    rows of both classes the training share of rain stands in."""
    a = rain_split(spark, data_dir)
    if not _trainable(a):
        return rain_share(a)
    return _rain_out(boosted_rain_model(a).transform(a.where(F.col("split") == "test")))


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest probability of rain tomorrow (500 trees, depth 10,
    leaves of 10 or more, square-root feature sampling)."""
    a = rain_split(spark, data_dir)
    if not _trainable(a):
        return rain_share(a)
    return _rain_out(forest_rain_model(a).transform(a.where(F.col("split") == "test")))


def adaboost_rain_model(a: DataFrame) -> AdaBoostModel:
    return fit_adaboost(a.where(F.col("split") == "train"))


def adaboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAMME boosting of depth-2 trees for rain tomorrow: 300 rounds at rate
    0.05, leaves of 10 or more."""
    a = rain_split(spark, data_dir)
    if not _trainable(a):
        return rain_share(a)
    return _rain_out(adaboost_rain_model(a).transform(a.where(F.col("split") == "test")))


NEXT_HOUR_TERMS = ("hour_sin", "hour_cos", "month_sin", "month_cos", "temp_trend_3h", "pres_trend_3h", "rhum_trend_3h", "neighbor_rain_sum", "prcp_lag_1", "prcp_lag_2", "rhum_pres_ratio")


def weighted_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for rain in the next hour with positives weighted by
    the fit rows' negative-to-positive ratio.  Boosting stops after 50 trees
    without a lower error on the validation tail; test rows never stop it."""
    path = job_output(spark, "weighted_boosted_classifier")
    d = X.next_hour_rain_feature_table(rain_era(combined(spark, data_dir)))
    three_way_split(d, ["target"], "time", 8760).write.parquet(path)  # many passes follow
    a = assemble(spark.read.parquet(path), NEXT_HOUR_TERMS).withColumn("label", F.col("rain_next_hour").cast("double"))
    fit = a.where(F.col("split") == "fit")
    if fit.agg(F.countDistinct("label").alias("k")).first()["k"] != 2:
        return share_forecast(fit, a.where(F.col("split") == "test"), "rain_next_hour", ["target", "time"])
    counts = fit.agg(F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos")).first()
    ratio = (counts["neg"] / counts["pos"]) if counts["pos"] else 1.0
    a = a.withColumn("w", F.when(F.col("label") == 1, F.lit(float(ratio))).otherwise(1.0))
    learner = BoostedTrees(trees=1000, rate=0.05, depth=6, row_share=0.8, column_share=0.8, target="label", weight="w", classifies=True, seed=SEED)
    model = fit_with_patience(learner, a.where(F.col("split") == "fit"), a.where(F.col("split") == "validation"), patience=50)
    p = model.transform(a.where(F.col("split") == "test"))
    return p.select("target", "time", F.col("rain_next_hour").alias("y_true"), positive_probability().alias("prob"))


def rain_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain job: three ensembles on the daily rain features, with
    confusion counts, classification report, ROC area, threshold sweep and
    permutation importances written beside the probabilities."""
    path = job_output(spark, "rain_classification_report")
    a = rain_split(spark, data_dir)
    a.write.parquet(f"{path}/dataset")
    a = spark.read.parquet(f"{path}/dataset")
    if not _trainable(a):
        return rain_share(a).withColumn("model", F.explode(F.array(*map(F.lit, ("boosted", "random_forest", "adaboost"))))).select("target", "date", "model", "y_true", "prob")
    test = a.where(F.col("split") == "test")
    models = rain_models(a)
    parts = [_rain_out(model.transform(test)).withColumn("model", F.lit(name)) for name, model in models.items()]
    probs = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("target", "date", "model", "y_true", "prob")
    probs.write.parquet(f"{path}/probabilities")
    probs = spark.read.parquet(f"{path}/probabilities")
    counts = M.confusion_counts(probs, ["model", "target"], "prob")
    counts.write.parquet(f"{path}/confusion")
    M.classification_report(counts, ["model", "target"]).write.parquet(f"{path}/report")
    M.roc_auc(probs, ["model", "target"], "prob").write.parquet(f"{path}/roc_auc")
    M.threshold_sweep(probs, ["model", "target"], "prob").write.parquet(f"{path}/threshold_sweep")
    perm = permutation_scores(test, models)
    perm.write.parquet(f"{path}/permutation_importance")
    return probs


def permutation_scores(test: DataFrame, models: dict, repeats: int = 10, seed: int = SEED) -> DataFrame:
    """Mean F1 lost when one test column is shuffled, over ``repeats``
    shuffles, per model and feature.  All shuffles run as one job: the test
    rows are copied per (feature, repeat), each copy's column is permuted
    within its target by a hash-ordered rank joined back to the row rank,
    and every copy is scored in one pass."""
    base = test.select("target", "date", "label", *RAIN_TERMS)
    reps = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(r).alias("repeat")) for f in RAIN_TERMS for r in range(repeats)]))
    copies = base.select("*", reps.alias("_k")).select("*", "_k.feature", "_k.repeat").drop("_k")
    grp = ["target", "feature", "repeat"]
    by_row = Window.partitionBy(*grp).orderBy("date")
    by_hash = Window.partitionBy(*grp).orderBy(F.xxhash64(F.lit(seed), "feature", "repeat", "target", "date"), "date")
    value = F.coalesce(*[F.when(F.col("feature") == f, F.col(f).cast("double")) for f in RAIN_TERMS])
    src = copies.select(*grp, F.row_number().over(by_hash).alias("_rn"), value.alias("_shuffled"))
    dst = copies.withColumn("_rn", F.row_number().over(by_row))
    perm = dst.join(src, [*grp, "_rn"])
    perm = perm.select(
        "target", "date", "label", "feature", "repeat",
        *[F.when(F.col("feature") == f, F.col("_shuffled")).otherwise(F.col(f).cast("double")).alias(f) for f in RAIN_TERMS],
    )
    perm = assemble(perm, RAIN_TERMS)
    orig = assemble(base, RAIN_TERMS)
    out = None
    for name, model in models.items():
        def f1(df, keys):
            p = positive_probability()
            pred = (p > 0.5)
            y = F.col("label") == 1
            agg = df.groupBy(*keys).agg(
                F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"), F.count_if(~pred & y).alias("fn")
            )
            return agg.withColumn("f1", F.coalesce(F.try_divide(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)))

        base_f1 = f1(model.transform(orig).withColumn("_m", F.lit(name)), ["_m"]).first()
        base_value = float(base_f1["f1"]) if base_f1 is not None else 0.0
        shuffled = f1(model.transform(perm), ["feature", "repeat"]).withColumn("_base", F.lit(base_value))
        imp = shuffled.groupBy("feature").agg(F.avg(F.col("_base") - F.col("f1")).alias("importance"), F.stddev_samp(F.col("_base") - F.col("f1")).alias("std"))
        imp = imp.withColumn("model", F.lit(name))
        out = imp if out is None else out.unionByName(imp)
    return out.select("model", "feature", "importance", "std")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean F1 lost over 10 shuffles of each test column, per rain model."""
    a = rain_split(spark, data_dir)
    if not _trainable(a):
        return spark.createDataFrame([], "model string, feature string, importance double, std double")
    test = a.where(F.col("split") == "test")
    return permutation_scores(test, rain_models(a))
