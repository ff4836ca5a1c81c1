"""Baseline forecasts of tomorrow's day and night temperature, of the
temperature 24 hours ahead and of rain tomorrow, and their score table.

Every forecaster returns one row per forecast with ``y_true`` and
``y_pred`` beside its keys, so one set of metrics scores all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.config import job_output
from meteolake.functions.scalars import day_number
from meteolake.operators.baselines import hashed_normal, hashed_uniform, trend_fit
from meteolake.operators.metrics import regression_scores
from meteolake.operators.splits import last_duration_split, last_hours_split, last_rows_split
from meteolake.plans.features import day_night_target_table, rain_daily_feature_table
from meteolake.plans.inputs import archive_grid, combined, grid, rain_era, series
from meteolake.operators.series import impute_by_rules

SEED = 42
PERIODS = ("day", "night")


# ------------------------------------------------------- next-day periods


def period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-night target rows in long form: (station, date, period, split,
    y_true, today) where ``today`` is the period's mean of the origin date;
    rows without a truth are dropped."""
    t = day_night_target_table(series(spark, data_dir))
    t = t.withColumn("split", last_duration_split(["station"], "date", 365))
    rows = F.array(
        *[
            F.struct(F.lit(p).alias("period"), F.col(f"target_temp_{p}").alias("y_true"), F.col(f"temp_{p}").alias("today"))
            for p in PERIODS
        ]
    )
    long = t.select("station", "date", "split", F.explode(rows).alias("r"))
    long = long.select("station", "date", "r.period", "split", "r.y_true", "r.today")
    return long.where(F.col("y_true").isNotNull())


def _test_out(df: DataFrame, pred: str = "y_pred") -> DataFrame:
    return df.where((F.col("split") == "test") & F.col(pred).isNotNull()).select(
        "station", "date", "period", "y_true", F.col(pred).alias("y_pred")
    )


def persistence_table(rows: DataFrame) -> DataFrame:
    return _test_out(rows.withColumn("y_pred", F.col("today")))


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's day and night mean forecast as today's."""
    return persistence_table(period_rows(spark, data_dir))


def monthly_mean_table(rows: DataFrame) -> DataFrame:
    keys = ["station", "period"]
    train = rows.where(F.col("split") == "train")
    prof = train.groupBy(*keys, F.month("date").alias("_m")).agg(F.avg("y_true").alias("_pm"))
    overall = train.groupBy(*keys).agg(F.avg("y_true").alias("_all"))
    test = rows.where(F.col("split") == "test").withColumn("_m", F.month("date"))
    x = test.join(overall, keys).join(prof, [*keys, "_m"], "left")
    return _test_out(x.withColumn("y_pred", F.coalesce("_pm", "_all")))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean of the period by the origin's month."""
    return monthly_mean_table(period_rows(spark, data_dir))


def decomposition_parts(rows: DataFrame) -> DataFrame:
    """Test rows with trend, day-of-year profile and the training residual
    deviation, per station and period."""
    keys = ["station", "period"]
    x = rows.withColumn("_k", day_number("date")).withColumn("_doy", F.dayofyear("date"))
    train = x.where(F.col("split") == "train")
    fit = trend_fit(train, keys, "y_true", "_k")
    tr = train.join(fit, keys).withColumn("_r", F.col("y_true") - (F.col("_a") + F.col("_b") * F.col("_k")))
    prof = tr.groupBy(*keys, "_doy").agg(F.avg("_r").alias("_p"))
    sigma = tr.join(prof, [*keys, "_doy"]).groupBy(*keys).agg(F.stddev_pop(F.col("_r") - F.col("_p")).alias("_sigma"))
    test = x.where(F.col("split") == "test").join(fit, keys).join(sigma, keys).join(prof, [*keys, "_doy"], "left")
    return test.withColumn("base_pred", F.col("_a") + F.col("_b") * F.col("_k") + F.coalesce(F.col("_p"), F.lit(0.0)))


def decomposition_table(rows: DataFrame) -> DataFrame:
    return _test_out(decomposition_parts(rows), "base_pred")


def decomposition_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend on the day number plus the training day-of-year mean of
    the detrended values."""
    return decomposition_table(period_rows(spark, data_dir))


def decomposition_with_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decomposition forecast plus seeded normal noise with the training
    residuals' population deviation."""
    x = decomposition_parts(period_rows(spark, data_dir))
    e = F.col("_sigma") * hashed_normal(SEED, F.col("station"), F.col("period"), F.col("date"))
    x = x.where(F.col("base_pred").isNotNull()).withColumn("y_pred", F.col("base_pred") + e)
    return x.select("station", "date", "period", "y_true", "base_pred", "y_pred")


def temperature_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = period_rows(spark, data_dir)
    parts = [
        persistence_table(rows).withColumn("model", F.lit("persistence")),
        monthly_mean_table(rows).withColumn("model", F.lit("monthly_mean")),
        decomposition_table(rows).withColumn("model", F.lit("decomposition")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def temperature_baselines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline job: forecasts of every baseline and their scores per
    station, model and period, both written as Parquet."""
    path = job_output(spark, "temperature_baselines_report")
    temperature_baseline_forecasts(spark, data_dir).write.parquet(f"{path}/forecasts")
    f = spark.read.parquet(f"{path}/forecasts")
    regression_scores(f, ["station", "model", "period"]).write.parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics")


# --------------------------------------------------- 24-hours-ahead hourly


def hourly_rows(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Origins on each station's repaired grid: temp at the origin t and at
    u = t + horizon hours, split at the station's last hour - 365 days."""
    return origin_rows(impute_by_rules(grid(spark, data_dir)), horizon)


def origin_rows(g: DataFrame, horizon: int) -> DataFrame:
    g = g.select("station", "time", "temp")
    w = Window.partitionBy("station").orderBy("time")
    g = g.select(
        "station", "time", "temp",
        F.lead("temp", horizon).over(w).alias("y_true"),
        F.lead("time", horizon).over(w).alias("target_time"),
    )
    return g.withColumn("split", last_hours_split(["station"], "time", 365 * 24))


def _hourly_out(x: DataFrame) -> DataFrame:
    x = x.where((F.col("split") == "test") & F.col("y_true").isNotNull() & F.col("y_pred").isNotNull())
    return x.select("station", F.col("target_time").alias("time"), "y_true", "y_pred")


def persistence_plus_delta_table(rows: DataFrame) -> DataFrame:
    train = rows.where((F.col("split") == "train") & F.col("temp").isNotNull() & F.col("y_true").isNotNull())
    delta = train.groupBy("station", F.hour("time").alias("_hr")).agg(F.avg(F.col("y_true") - F.col("temp")).alias("_delta"))
    x = rows.withColumn("_hr", F.hour("time")).join(delta, ["station", "_hr"], "left")
    return _hourly_out(x.withColumn("y_pred", F.col("temp") + F.col("_delta")))


def persistence_plus_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current temperature plus the mean training 24-hour change for the
    hour of day."""
    return persistence_plus_delta_table(hourly_rows(spark, data_dir))


def month_hour_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean temperature of the origin's month and hour."""
    return month_hour_table(hourly_rows(spark, data_dir))


def month_hour_table(rows: DataFrame) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    prof = train.groupBy("station", F.month("time").alias("_m"), F.hour("time").alias("_hr")).agg(F.avg("temp").alias("_p"))
    overall = train.groupBy("station").agg(F.avg("temp").alias("_all"))
    x = rows.withColumn("_m", F.month("time")).withColumn("_hr", F.hour("target_time"))
    x = x.join(overall, ["station"], "left").join(prof, ["station", "_m", "_hr"], "left")
    return _hourly_out(x.withColumn("y_pred", F.coalesce("_p", "_all")))


def decomposition_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-stepped linear trend plus day-of-year and hour-of-day profiles
    of the training residuals, evaluated at the target time."""
    return decomposition_hourly_table(hourly_rows(spark, data_dir))


def decomposition_hourly_table(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("_k", day_number(F.to_date("time")))
    train = rows.where((F.col("split") == "train") & F.col("temp").isNotNull())
    fit = trend_fit(train, ["station"], "temp", "_k", min_distinct_x=1)
    tr = train.join(fit, ["station"]).withColumn("_r1", F.col("temp") - (F.col("_a") + F.col("_b") * F.col("_k")))
    tr = tr.withColumn("_doy", F.dayofyear("time")).withColumn("_hr", F.hour("time"))
    pdoy = tr.groupBy("station", "_doy").agg(F.avg("_r1").alias("_pd"))
    phour = tr.join(pdoy, ["station", "_doy"]).groupBy("station", "_hr").agg(F.avg(F.col("_r1") - F.col("_pd")).alias("_ph"))
    u = F.col("target_time")
    x = rows.where(F.col("split") == "test").withColumn("_ku", day_number(F.to_date(u)))
    x = x.withColumn("_doy", F.dayofyear(u)).withColumn("_hr", F.hour(u))
    x = x.join(fit, ["station"]).join(pdoy, ["station", "_doy"], "left").join(phour, ["station", "_hr"], "left")
    pred = F.col("_a") + F.col("_b") * F.col("_ku") + F.coalesce(F.col("_pd"), F.lit(0.0)) + F.coalesce(F.col("_ph"), F.lit(0.0))
    return _hourly_out(x.withColumn("y_pred", pred))


HORIZONS = (1, 24)


def hourly_baselines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four simple forecasts of the next hour and of the same hour
    tomorrow on each archive station's last year; the forecasts, and their
    mean absolute error by month and by hour, are written too."""
    path = job_output(spark, "hourly_baselines_report")
    archive_grid(spark, data_dir).select("station", "time", "temp").write.parquet(f"{path}/grid")
    g = spark.read.parquet(f"{path}/grid")
    for h in HORIZONS:
        rows = origin_rows(g, h)
        models = {
            "persistence": _hourly_out(rows.withColumn("y_pred", F.col("temp"))),
            "persistence_delta": persistence_plus_delta_table(rows),
            "climatology": month_hour_table(rows),
            "decomposition": decomposition_hourly_table(rows),
        }
        for name, forecasts in models.items():
            forecasts.withColumns({"model": F.lit(name), "horizon": F.lit(h)}).write.mode("append").parquet(f"{path}/forecasts")
    f = spark.read.parquet(f"{path}/forecasts")
    grains = F.array(*[F.struct(F.lit(n).alias("grain"), part("time").alias("bucket")) for n, part in (("month", F.month), ("hour", F.hour))])
    errors = f.select("station", "model", "horizon", F.abs(F.col("y_true") - F.col("y_pred")).alias("e"), F.explode(grains).alias("g"))
    errors.groupBy("station", "model", "horizon", "g.grain", "g.bucket").agg(F.count("*").alias("n"), F.avg("e").alias("mae")).write.parquet(f"{path}/calendar_errors")
    regression_scores(f, ["station", "model", "horizon"]).write.parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


# ------------------------------------------------------------ rain baselines


def rain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain rows with the last 365 per target marked test."""
    d = rain_daily_feature_table(rain_era(combined(spark, data_dir)))
    return d.withColumn("split", last_rows_split(["target"], "date", 365))


def rain_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain tomorrow predicted as rain today."""
    r = rain_rows(spark, data_dir).where(F.col("split") == "test")
    return r.select("target", "date", F.col("rain_tomorrow").alias("y_true"), F.col("rain_today").alias("y_pred"))


def _train_rate(r: DataFrame) -> DataFrame:
    return r.where(F.col("split") == "train").groupBy("target").agg(F.avg("rain_tomorrow").alias("_rate"))


def rain_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain tomorrow drawn at 50% and at the training rate, seed 42."""
    r = rain_rows(spark, data_dir)
    test = r.where(F.col("split") == "test").join(_train_rate(r), ["target"], "left")
    variants = F.array(
        F.struct(F.lit("half").alias("variant"), F.lit(0.5).alias("p")),
        F.struct(F.lit("train_rate").alias("variant"), F.col("_rate").alias("p")),
    )
    x = test.select("target", "date", "rain_tomorrow", F.explode(variants).alias("v"))
    u = hashed_uniform(SEED, F.col("target"), F.col("date"), F.col("v.variant"))
    return x.select(
        "target", "date", "v.variant", "v.p", F.col("rain_tomorrow").alias("y_true"),
        F.when(u < F.col("v.p"), 1).otherwise(0).alias("y_pred"),
    )


def rain_random_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain tomorrow drawn at the training rate of rain for the month."""
    r = rain_rows(spark, data_dir)
    monthly = r.where(F.col("split") == "train").groupBy("target", "month").agg(F.avg("rain_today").alias("_pm"))
    test = r.where(F.col("split") == "test").join(_train_rate(r), ["target"], "left").join(monthly, ["target", "month"], "left")
    p = F.coalesce(F.col("_pm"), F.col("_rate"))
    u = hashed_uniform(SEED, F.col("target"), F.col("date"), F.lit("monthly"))
    return test.select("target", "date", p.alias("p"), F.col("rain_tomorrow").alias("y_true"), F.when(u < p, 1).otherwise(0).alias("y_pred"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain-tomorrow positive rate and negative-to-positive ratio."""
    d = rain_daily_feature_table(rain_era(combined(spark, data_dir)))
    agg = d.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rain_tomorrow").alias("positive_rate"),
        F.count_if(F.col("rain_tomorrow") == 0).alias("_neg"),
        F.count_if(F.col("rain_tomorrow") == 1).alias("_pos"),
    )
    return agg.select("target", "n", "positive_rate", F.try_divide(F.col("_neg").cast("double"), F.col("_pos")).alias("neg_pos_ratio"))
