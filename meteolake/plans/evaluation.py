"""Scores of the forecasts: regression metrics, calendar error profiles,
confusion counts, classification reports, ROC area, threshold sweeps,
residual diagnostics and the stationarity test of the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import metrics as M
from meteolake.operators.features import at_offset
from meteolake.operators.stationarity import adf_test as adf
from meteolake.functions.scalars import epoch_hours
from meteolake.plans import baselines as B
from meteolake.plans.features import exog_subdaily_table, rain_snapshot_feature_table
from meteolake.plans.inputs import combined, daily, filled_grid, rain_era


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R^2 of the persistence forecast per station."""
    return M.regression_scores(B.persistence_forecast(spark, data_dir), ["station"])


def metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and night scores of each baseline over all stations."""
    return M.regression_scores(B.temperature_baseline_forecasts(spark, data_dir), ["model", "period"])


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the hourly persistence-plus-delta forecast by month and by
    hour of the target time; both groupings in one aggregation."""
    f = B.persistence_plus_delta(spark, data_dir)
    routes = F.array(
        F.struct(F.lit("month").alias("grain"), F.month("time").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.hour("time").alias("bucket")),
    )
    x = f.select("station", F.abs(F.col("y_true") - F.col("y_pred")).alias("_ae"), F.explode(routes).alias("r"))
    return x.groupBy("station", F.col("r.grain").alias("grain"), F.col("r.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_ae").alias("mae")
    )


def metrics_on_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average 3-hour truth and a stand-in forecast (the previous bucket's
    temperature) into calendar day and night means, then score the means."""
    x = exog_subdaily_table(filled_grid(spark, data_dir)).select("station", "bucket_start", "temp")
    x = x.withColumn("_h", epoch_hours("bucket_start"))
    x = x.withColumn("y_pred", at_offset("temp", -3, ["station"])).where(F.col("y_pred").isNotNull() & F.col("temp").isNotNull())
    h = F.hour("bucket_start")
    period = F.when(h.between(6, 15), "day").otherwise("night")
    means = x.groupBy("station", F.to_date("bucket_start").alias("date"), period.alias("period")).agg(
        F.avg("temp").alias("t"), F.avg("y_pred").alias("p")
    )
    err = F.col("t") - F.col("p")
    return means.groupBy("station", "period").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of rain persistence at threshold 0.5."""
    return M.confusion_counts(B.rain_persistence(spark, data_dir), ["target"], "y_pred")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of rain persistence."""
    counts = M.confusion_counts(B.rain_persistence(spark, data_dir), ["target"], "y_pred")
    return M.classification_report(counts, ["target"])


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rain_snapshot_feature_table(rain_era(combined(spark, data_dir)))
    return r.select("target", (F.col("rhum") / 100.0).alias("score"), F.col("rain_tomorrow").alias("y_true"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the humidity stand-in score for rain tomorrow."""
    return M.roc_auc(_stand_in_scores(spark, data_dir), ["target"], "score")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positives and negatives of the stand-in score at thresholds
    0.01 .. 0.99."""
    return M.threshold_sweep(_stand_in_scores(spark, data_dir), ["target"], "score")


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of standardised persistence residuals per station and
    period."""
    f = B.persistence_forecast(spark, data_dir).withColumn("e", F.col("y_true") - F.col("y_pred"))
    return M.residual_histogram(f, ["station", "period"], "e")


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal quantile points of the persistence forecast's residuals, which
    show whether intervals that assume normal errors would hold."""
    f = B.persistence_forecast(spark, data_dir).withColumn("e", F.col("y_true") - F.col("y_pred"))
    return M.normal_points(f, ["station", "period"], "e", ["date"])


def residual_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of persistence residuals at lags 1-10."""
    f = B.persistence_forecast(spark, data_dir).withColumn("e", F.col("y_true") - F.col("y_pred"))
    return M.autocorrelation(f, ["station", "period"], "date", "e")


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each station's daily mean
    temperature (constant only, lag by AIC): whether the series needs
    differencing before a seasonal model is fitted."""
    return adf(daily(spark, data_dir), ["station"], "date", "temp")
