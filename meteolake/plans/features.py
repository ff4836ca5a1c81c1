"""Supervised feature tables for the temperature and rain models, the
exogenous tables of the seasonal model and the exported model files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.config import job_output
from meteolake.functions.scalars import calendar_parts, cyclical, dew_point, humidity_pressure_ratio, neighbor_rain_sum, wind_components
from meteolake.operators.features import (
    HOUR_INDEX,
    at_offset,
    drop_any_null,
    full_trailing,
    hour_window,
    period_targets,
    snapshot_period,
    trailing,
    with_hour_index,
)
from meteolake.operators.joins import ROLES, align_stations, attach_previous_day, snapshot_asof
from meteolake.operators.resample import day_night_means, resample, wet_flag
from meteolake.operators.series import interpolate_linear, row_position
from meteolake.operators.windows import expanding_climatology
from meteolake.plans.aggregates import band_aggs
from meteolake.plans.inputs import combined, daily, filled_grid, rain_era, series
from meteolake.sources.tables import station_links

TWO_PI_DOY = 365.0


def _doy(t):
    s, c = cyclical(F.dayofyear(t), TWO_PI_DOY)
    return [s.alias("doy_sin"), c.alias("doy_cos")]


# ---------------------------------------------------------------- targets


def day_night_target_table(s: DataFrame) -> DataFrame:
    """Day and night mean temperature of each date beside those of the next
    date (null when the next date has no row)."""
    dn = day_night_means(s, "temp", ["station"], anchor="evening")
    dn = dn.select("station", "date", F.col("day_temp").alias("temp_day"), F.col("night_temp").alias("temp_night"))
    w = Window.partitionBy("station").orderBy("date")
    is_next = F.lead("date").over(w) == F.date_add("date", 1)
    return dn.select(
        "*",
        F.when(is_next, F.lead("temp_day").over(w)).alias("target_temp_day"),
        F.when(is_next, F.lead("temp_night").over(w)).alias("target_temp_night"),
    )


def day_night_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-night target table, written as Parquet and read back."""
    t = day_night_target_table(series(spark, data_dir))
    path = job_output(spark, "day_night_targets")
    t.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------- single-station snapshots


def snapshot_feature_table(g: DataFrame) -> DataFrame:
    keys = ["station"]
    x = with_hour_index(g)
    x = x.select(
        "station",
        "time",
        F.col("temp").alias("temp_now"),
        F.col("pres").alias("pres_now"),
        F.col("rhum").alias("rhum_now"),
        F.col("wspd").alias("wspd_now"),
        F.col("cldc").alias("cldc_now"),
        F.col("prcp").alias("prcp_now"),
        (F.col("pres") - at_offset("pres", -3, keys)).alias("pres_trend_3h"),
        (F.col("temp") - at_offset("temp", -1, keys)).alias("temp_trend_1h"),
        (F.col("temp") - at_offset("temp", -3, keys)).alias("temp_trend_3h"),
        snapshot_period().alias("period"),
    ).where(F.col("period").isNotNull())
    x = x.select(
        "*",
        F.to_date("time").alias("date"),
        dew_point("temp_now", "rhum_now").alias("dew_point"),
        *_doy("time"),
        F.month("time").alias("month"),
    )
    out = x.join(period_targets(g), ["station", "date", "period"])
    cols = [
        "station", "date", "period", "temp_now", "pres_now", "rhum_now", "wspd_now", "cldc_now", "prcp_now",
        "pres_trend_3h", "temp_trend_1h", "temp_trend_3h", "dew_point", "doy_sin", "doy_cos", "month", "target",
    ]
    return drop_any_null(out.select(*cols))


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """13 readings and trends at the hour before each day or night period,
    beside the period's mean temperature."""
    return snapshot_feature_table(filled_grid(spark, data_dir))


LAG_MEASURES = ("temp", "pres", "rhum", "wspd")
LAG_HOURS = (0, 1, 3, 6, 12, 24)


def lag_feature_table(g: DataFrame) -> DataFrame:
    keys = ["station"]
    x = with_hour_index(g)
    cols = []
    for m in LAG_MEASURES:
        for k in LAG_HOURS:
            cols.append((F.col(m) if k == 0 else at_offset(m, -k, keys)).alias(f"{m}_lag_{k}h"))
    cols += [
        (F.col("temp") - at_offset("temp", -3, keys)).alias("temp_trend_3h"),
        (F.col("temp") - at_offset("temp", -12, keys)).alias("temp_trend_12h"),
        (F.col("pres") - at_offset("pres", -6, keys)).alias("pres_trend_6h"),
        (F.col("pres") - at_offset("pres", -24, keys)).alias("pres_trend_24h"),
    ]
    for n in (6, 24):
        for m in ("temp", "pres"):
            mean, std = full_trailing(m, n, keys, include_current=False)
            cols += [mean.alias(f"{m}_mean_{n}h"), std.alias(f"{m}_std_{n}h")]
    x = x.select("station", "time", *cols, dew_point("temp", "rhum").alias("dew_point"), snapshot_period().alias("period"))
    x = x.where(F.col("period").isNotNull()).select(
        "*", F.to_date("time").alias("date"), *_doy("time"), F.month("time").alias("month")
    )
    out = x.join(period_targets(g), ["station", "date", "period"]).where(F.col("target").isNotNull())
    order = ["station", "date", "period"] + [f"{m}_lag_{k}h" for m in LAG_MEASURES for k in LAG_HOURS]
    order += ["temp_trend_3h", "temp_trend_12h", "pres_trend_6h", "pres_trend_24h"]
    order += ["temp_mean_6h", "temp_std_6h", "pres_mean_6h", "pres_std_6h", "temp_mean_24h", "temp_std_24h", "pres_mean_24h", "pres_std_24h"]
    order += ["dew_point", "doy_sin", "doy_cos", "month", "target"]
    return out.select(*order)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 lag, trend, rolling and calendar features at the snapshot hour."""
    return lag_feature_table(filled_grid(spark, data_dir))


# ---------------------------------------------------- multi-station tables


def spatial_feature_table(wide: DataFrame) -> DataFrame:
    x = wide.select(
        "target",
        "time",
        F.col("temp").alias("temp_start"),
        F.col("pres").alias("pres_start"),
        F.col("rhum").alias("rhum_start"),
        F.col("wspd").alias("wspd_start"),
        *[c for r in ROLES for c in ((F.col(f"temp_{r}") - F.col("temp")).alias(f"diff_temp_{r}"), (F.col(f"pres_{r}") - F.col("pres")).alias(f"diff_pres_{r}"))],
        *[c.alias(n) for c, n in zip(wind_components("wdir"), ("wdir_sin", "wdir_cos"))],
        *_doy("time"),
        F.to_date("time").alias("date"),
        snapshot_period().alias("period"),
    ).where(F.col("period").isNotNull())
    t = period_targets(wide.select(F.col("target").alias("_k"), "time", "temp"), ["_k"]).select(
        F.col("_k").alias("target"), "date", "period", F.col("target").alias("target_temp")
    )
    out = x.join(t, ["target", "date", "period"])
    cols = ["target", "date", "period", "temp_start", "pres_start", "rhum_start", "wspd_start"]
    cols += [f"diff_{m}_{r}" for r in ROLES for m in ("temp", "pres")]
    cols += ["wdir_sin", "wdir_cos", "doy_sin", "doy_cos", "target_temp"]
    return drop_any_null(out.select(*cols))


def spatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot readings, neighbour gradients, wind and season per target."""
    return spatial_feature_table(combined(spark, data_dir))


def rain_daily_feature_table(wide: DataFrame) -> DataFrame:
    d = wide.groupBy("target", F.to_date("time").alias("date")).agg(
        F.sum("prcp").alias("prcp"),
        F.avg("temp").alias("temp"),
        F.avg("pres").alias("pres"),
        F.avg("rhum").alias("rhum"),
        F.avg("wspd").alias("wspd"),
    )
    d = d.withColumn("rain_today", wet_flag("prcp"))
    w = Window.partitionBy("target").orderBy("date")
    is_next = F.lead("date").over(w) == F.date_add("date", 1)
    d = d.withColumn("rain_tomorrow", F.when(is_next, F.lead("rain_today").over(w)))
    d = d.select(
        "target", "date", "prcp", "temp", "pres", "rhum", "wspd", *_doy("date"), "rain_today",
        F.month("date").alias("month"), F.dayofyear("date").alias("day_of_year"), "rain_tomorrow",
    )
    return drop_any_null(d)


def rain_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain dataset from the rain-era rows, labelled with rain tomorrow."""
    return rain_daily_feature_table(rain_era(combined(spark, data_dir)))


def rain_snapshot_feature_table(wide: DataFrame) -> DataFrame:
    keys = ["target"]
    x = with_hour_index(wide)
    flags = []
    for r in ROLES:
        for n in (6, 12):
            frame = hour_window(keys).rangeBetween(-n, -1)
            full = F.count(F.lit(1)).over(frame) == n
            flags.append(F.when(full & (F.sum(f"prcp_{r}").over(frame) > 0), 1).otherwise(0).alias(f"neighbor_rain_{n}h_{r}"))
    x = x.select(
        "target", "time", "temp", "pres", "rhum", "wspd",
        (F.col("rhum") - at_offset("rhum", -3, keys)).alias("rhum_rise_3h"),
        *[c.alias(n) for c, n in zip(wind_components("wdir"), ("wdir_sin", "wdir_cos"))],
        *flags,
    ).where(F.hour("time") == 23)
    x = x.withColumn("date", F.to_date("time"))
    day = wide.groupBy("target", F.to_date("time").alias("_d")).agg(F.sum("prcp").alias("_p"))
    prev = day.select("target", F.date_add("_d", 1).alias("date"), F.col("_p").alias("prcp_1d"))
    nxt = day.select("target", F.date_sub("_d", 1).alias("date"), wet_flag("_p").alias("rain_tomorrow"))
    out = x.join(prev, ["target", "date"], "left").join(nxt, ["target", "date"], "left")
    out = out.select(
        "target", "date", "temp", "pres", "rhum", "wspd", dew_point("temp", "rhum").alias("dew_point"),
        "rhum_rise_3h", "prcp_1d", *_doy("date"), "wdir_sin", "wdir_cos",
        wet_flag("prcp_1d").alias("rain_yesterday_any"),
        *[f"neighbor_rain_{n}h_{r}" for r in ROLES for n in (6, 12)],
        "rain_tomorrow",
    )
    return drop_any_null(out)


def rain_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 features at 23:00 labelled with rain tomorrow."""
    return rain_snapshot_feature_table(rain_era(combined(spark, data_dir)))


# ------------------------------------------------------ daily and hourly sets


def daily_summary_feature_table(g: DataFrame) -> DataFrame:
    t = F.col("time")

    def known_t(c):
        return F.when(F.col(c).isNotNull(), t)

    d = g.groupBy("station", F.to_date("time").alias("date")).agg(
        F.avg("temp").alias("temp_mean"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.stddev_samp("temp").alias("temp_std"),
        F.avg("rhum").alias("rhum_mean"),
        F.avg("pres").alias("pres_mean"),
        F.avg("wspd").alias("wspd_mean"),
        F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("prcp_sum"),
        F.max_by("temp", known_t("temp")).alias("temp_last"),
        F.max_by("pres", known_t("pres")).alias("pres_last"),
        *band_aggs(),
    )
    w = Window.partitionBy("station").orderBy(F.unix_date("date"))

    def at(k):
        return F.first("temp_mean").over(w.rangeBetween(k, k))

    d = d.select(
        "station", "date", "temp_mean", "temp_min", "temp_max", "temp_std", "rhum_mean", "pres_mean", "wspd_mean",
        "prcp_sum", "temp_last", "pres_last", (F.col("temp_max") - F.col("temp_min")).alias("temp_range"),
        "evening_temp", "morning_temp", "evening_morning_diff", *_doy("date"),
        at(-1).alias("temp_mean_lag1"), at(-2).alias("temp_mean_lag2"), at(1).alias("target"),
    )
    return drop_any_null(d)


def daily_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics, band means, last values, season and two lags,
    labelled with the next date's mean temperature."""
    return daily_summary_feature_table(filled_grid(spark, data_dir))


def hourly_lag_feature_table(g: DataFrame) -> DataFrame:
    keys = ["station"]
    x = with_hour_index(g)
    m3, s3 = full_trailing("temp", 3, keys, include_current=True)
    x = x.select(
        "station", "time", F.hour("time").alias("hour"), "temp",
        at_offset("temp", -1, keys).alias("temp_lag_1"),
        at_offset("temp", -2, keys).alias("temp_lag_2"),
        at_offset("temp", -24, keys).alias("temp_lag_24"),
        m3.alias("temp_mean_3h"), s3.alias("temp_std_3h"),
        at_offset("temp", 24, keys).alias("target"),
    )
    dm = g.groupBy("station", F.to_date("time").alias("date")).agg(F.avg("temp").alias("daily_mean_prev"))
    x = attach_previous_day(x, dm)
    cols = ["station", "time", "hour", "temp", "temp_lag_1", "temp_lag_2", "temp_lag_24", "temp_mean_3h", "temp_std_3h", "daily_mean_prev", "target"]
    return drop_any_null(x.select(*cols))


def hourly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly dataset for the temperature 24 hours ahead."""
    return hourly_lag_feature_table(filled_grid(spark, data_dir))


def daily_lag_feature_table(d: DataFrame) -> DataFrame:
    w = Window.partitionBy("station").orderBy("date")
    w7 = w.rowsBetween(-6, 0)
    x = d.select(
        "station", "date", "temp",
        F.lag("temp", 1).over(w).alias("temp_lag_1"),
        F.lag("temp", 2).over(w).alias("temp_lag_2"),
        F.lag("temp", 3).over(w).alias("temp_lag_3"),
        (F.col("temp") - F.lag("temp", 1).over(w)).alias("temp_change"),
        F.when(F.count("temp").over(w7) == 7, F.avg("temp").over(w7)).alias("temp_mean_7d"),
        "rhum", "pres", "wspd", "prcp",
        F.month("date").alias("month"),
        F.lead("temp", 1).over(w).alias("target"),
    )
    return drop_any_null(x)


def daily_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dataset: past temperature shifts, last change, 7-day mean,
    month and four readings, labelled with the next day's temperature."""
    return daily_lag_feature_table(daily(spark, data_dir))


def hourly_context_feature_table(wide: DataFrame) -> DataFrame:
    keys = ["target"]
    x = with_hour_index(wide)
    hs, hc = cyclical(F.hour("time"), 24.0)
    ws, wc = wind_components("wdir", null_as_zero=True)
    x = x.select(
        "target", "time",
        hs.alias("hour_sin"), hc.alias("hour_cos"), *_doy("time"), "temp", "pres",
        F.coalesce(F.col("temp") - at_offset("temp", -3, keys), F.lit(0.0)).alias("temp_diff_3h"),
        F.coalesce(F.col("pres") - at_offset("pres", -3, keys), F.lit(0.0)).alias("pres_diff_3h"),
        ws.alias("wdir_sin"), wc.alias("wdir_cos"),
        *[c for r in ROLES for c in ((F.col(f"temp_{r}") - F.col("temp")).alias(f"diff_temp_{r}"), (F.col(f"pres_{r}") - F.col("pres")).alias(f"diff_pres_{r}"))],
        at_offset("temp", 24, keys).alias("target_temp"),
    )
    known_t = F.when(F.col("temp").isNotNull(), F.col("time"))
    h = F.hour("time")
    prev = wide.groupBy(F.col("target").alias("station"), F.to_date("time").alias("date")).agg(
        F.avg("temp").alias("prev_temp_mean"),
        F.max("temp").alias("prev_temp_max"),
        F.min("temp").alias("prev_temp_min"),
        F.max_by("temp", known_t).alias("prev_temp_last"),
        F.avg(F.when(h.between(20, 23), F.col("temp"))).alias("prev_evening_temp"),
    )
    x = attach_previous_day(x.withColumnRenamed("target", "station"), prev).withColumnRenamed("station", "target")
    cols = ["target", "time", "hour_sin", "hour_cos", "doy_sin", "doy_cos", "temp", "pres", "temp_diff_3h", "pres_diff_3h", "wdir_sin", "wdir_cos"]
    cols += [f"diff_{m}_{r}" for r in ROLES for m in ("temp", "pres")]
    cols += ["prev_temp_mean", "prev_temp_max", "prev_temp_min", "prev_temp_last", "prev_evening_temp", "target_temp"]
    return drop_any_null(x.select(*cols))


def hourly_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly multi-station dataset for the temperature 24 hours ahead."""
    return hourly_context_feature_table(combined(spark, data_dir))


def next_hour_rain_feature_table(wide: DataFrame) -> DataFrame:
    keys = ["target"]
    x = with_hour_index(wide)
    hs, hc = cyclical(F.hour("time"), 24.0)
    ms, mc = cyclical(F.month("time"), 12.0)
    nxt = at_offset("prcp", 1, keys)
    x = x.select(
        "target", "time", hs.alias("hour_sin"), hc.alias("hour_cos"), ms.alias("month_sin"), mc.alias("month_cos"),
        (F.col("temp") - at_offset("temp", -3, keys)).alias("temp_trend_3h"),
        (F.col("pres") - at_offset("pres", -3, keys)).alias("pres_trend_3h"),
        (F.col("rhum") - at_offset("rhum", -3, keys)).alias("rhum_trend_3h"),
        neighbor_rain_sum(*[f"prcp_{r}" for r in ROLES]).alias("neighbor_rain_sum"),
        at_offset("prcp", -1, keys).alias("prcp_lag_1"),
        at_offset("prcp", -2, keys).alias("prcp_lag_2"),
        humidity_pressure_ratio("rhum", "pres").alias("rhum_pres_ratio"),
        F.when(nxt.isNotNull(), F.when(nxt > 0, 1).otherwise(0)).alias("rain_next_hour"),
    )
    return drop_any_null(x)


def next_hour_rain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly multi-station dataset for rain in the next hour."""
    return next_hour_rain_feature_table(rain_era(combined(spark, data_dir)))


# ---------------------------------------------------- seasonal-model inputs


def _climatology_and_cycle(x: DataFrame, start: str, by_extra=()) -> DataFrame:
    doy = F.dayofyear(start)
    return x.withColumn("climatology", expanding_climatology("temp", [doy, *by_extra], ["station"], start))


def exog_subdaily_table(g: DataFrame, hours: int = 3) -> DataFrame:
    b = resample(g, hours, {"temp": "mean", "pres": "mean", "rhum": "mean", "cldc": "mean"})
    b = _climatology_and_cycle(b, "bucket_start")
    w = Window.partitionBy("station").orderBy("bucket_start")

    def lag(c, k=1):
        return F.lag(c, k).over(w)

    x = b.select(
        "station", "bucket_start", "temp", "climatology",
        lag("pres").alias("pres_lag1"), lag("rhum").alias("rhum_lag1"), lag("cldc").alias("cldc_lag1"),
        (lag("pres") - lag("pres", 2)).alias("pres_trend"),
        dew_point(lag("temp"), lag("rhum")).alias("dew_point_lag1"),
        *_doy("bucket_start"),
    )
    return drop_any_null(x)


def exog_subdaily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour exogenous table of the seasonal model."""
    return exog_subdaily_table(filled_grid(spark, data_dir))


def exog_half_day_table(g: DataFrame) -> DataFrame:
    meas = {"temp": "mean", "pres": "mean", "rhum": "mean", "cldc": "mean", "wspd": "mean", "prcp": "sum"}
    p = resample(g, 12, meas, offset_hours=6, out_col="period_start")
    p = p.withColumn("is_day", (F.hour("period_start") == 6).cast("int"))
    p = p.withColumn("climatology", expanding_climatology("temp", [F.dayofyear("period_start"), F.col("is_day")], ["station"], "period_start"))
    w = Window.partitionBy("station").orderBy("period_start")

    def lag(c, k=1):
        return F.lag(c, k).over(w)

    s, c = cyclical(F.dayofyear("period_start"), 365.25)
    x = p.select(
        "station", "period_start", "is_day", "temp", s.alias("doy_sin"), c.alias("doy_cos"), "climatology",
        *[lag(m).alias(f"{m}_lag1") for m in ("temp", "pres", "rhum", "cldc", "wspd", "prcp")],
        (lag("temp") - lag("temp", 2)).alias("temp_trend"),
    )
    return drop_any_null(x)


def exog_half_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-hour exogenous table of the seasonal model."""
    return exog_half_day_table(filled_grid(spark, data_dir))


def exog_snapshot_table(g: DataFrame) -> DataFrame:
    b = resample(g, 3, {"temp": "mean"})
    b = _climatology_and_cycle(b, "bucket_start")
    keys = ["station"]
    gx = with_hour_index(g).select(
        "station", "time", dew_point("temp", "rhum").alias("dew"), (F.col("pres") - at_offset("pres", -12, keys)).alias("ptrend")
    )
    snaps = snapshot_asof(gx, ["dew", "ptrend"])
    x = b.join(snaps, ["station", "bucket_start"], "left").select(
        "station", "bucket_start", "is_day", "temp", "climatology", *_doy("bucket_start"),
        F.col("snap_dew").alias("snap_dew_point"), F.col("snap_ptrend").alias("snap_pres_trend"),
    )
    return drop_any_null(x)


def exog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour exogenous table whose dew point and pressure trend are
    frozen at each period's snapshot."""
    return exog_snapshot_table(filled_grid(spark, data_dir))


# ------------------------------------------------------------ model files

EXPORT_ZERO = ("prcp", "snwd", "wpgt", "cldc", "tsun")
EXPORT_INTERP = ("temp", "pres", "wspd", "rhum")


def clean_station_table(s: DataFrame) -> DataFrame:
    x = row_position(s, ["station"], "time")
    x = interpolate_linear(x, EXPORT_INTERP, ["station"], "_pos")
    whole = Window.partitionBy("station")
    out = []
    for c in x.columns:
        if c in EXPORT_ZERO:
            has = F.max(F.col(c).isNotNull().cast("int")).over(whole) == 1
            out.append(F.when(has, F.coalesce(F.col(c), F.lit(0.0))).alias(c))
        elif c != "_pos":
            out.append(F.col(c))
    x = x.select(*out)
    hs, hc = cyclical(F.hour("time"), 24.0)
    return x.select("*", *calendar_parts("time"), F.hour("time").alias("hour"), hs.alias("hour_sin"), hc.alias("hour_cos"))


def clean_station_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station model file, written partitioned by station."""
    t = clean_station_table(series(spark, data_dir))
    path = job_output(spark, "clean_station_export")
    t.write.partitionBy("station").parquet(path)
    return spark.read.schema(t.schema).parquet(path).select(*t.columns)


MULTI_MEASURES = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "cldc")


def clean_multi_station_table(wide: DataFrame, links: DataFrame) -> DataFrame:
    """The complete rows of the aligned table ``wide`` after its repair."""
    cols = [c for c in wide.columns if c not in ("target", "time")]
    x = row_position(wide, ["target"], "time")
    x = interpolate_linear(x, cols, ["target"], "_pos", limit=3).drop("_pos")
    zero = [c for c in cols if c.split("_")[0] in ("prcp", "snwd", "wpgt")] + ["cldc"]
    roles = links.groupBy(F.col("target").alias("_t")).agg(*[F.max((F.col("role") == r).cast("int")).alias(f"_has_{r}") for r in ROLES])
    x = x.join(roles, x["target"] == roles["_t"], "left")
    complete = F.lit(True)
    for c in cols:
        role = next((r for r in ROLES if c.endswith(f"_{r}")), None)
        if c in zero:  # columns of a role that the target lacks stay null
            x = x.withColumn(c, F.coalesce(F.col(c), F.when(F.col(f"_has_{role}") == 1, 0.0) if role else F.lit(0.0)))
        ok = F.col(c).isNotNull()
        if role:
            ok = ok | (F.coalesce(F.col(f"_has_{role}"), F.lit(0)) == 0)
        complete = complete & ok
    return x.where(complete).select("target", "time", *cols)


def dropped_rows(wide: DataFrame, kept: DataFrame) -> DataFrame:
    """Number of rows of each target in ``wide``, and of those not in ``kept``.
    Rows are only counted, so their measures are neither aligned nor repaired again."""
    n_kept = kept.groupBy("target").agg(F.count(F.lit(1)).alias("_kept"))
    rows = wide.groupBy("target").agg(F.count(F.lit(1)).alias("n_rows")).join(n_kept, "target", "left")
    return rows.select("target", (F.col("n_rows") - F.coalesce(F.col("_kept"), F.lit(0))).alias("n_dropped"), "n_rows")


def clean_multi_station_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide target-plus-neighbours table with short gaps interpolated, event
    measures zero-filled and incomplete rows dropped; written with a report
    of the dropped rows."""
    links = station_links(spark, data_dir)
    wide = align_stations(series(spark, data_dir), links, MULTI_MEASURES, MULTI_MEASURES)
    path = job_output(spark, "clean_multi_station_export")
    clean_multi_station_table(wide, links).write.parquet(f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    dropped_rows(wide, table).write.parquet(f"{path}/dropped_rows")
    return table


def build_combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined table job: gap and null reports before and after
    repair, the combined table and its rain-era slice, written as Parquet."""
    from meteolake.operators import quality
    from meteolake.plans.inputs import MODEL_START, ts

    path = job_output(spark, "build_combined_table")
    before = series(spark, data_dir).where(F.col("time") >= ts(MODEL_START))
    # The repaired grid feeds two reports and the combined table: it is
    # written once and read back rather than re-derived three times.
    filled_grid(spark, data_dir).write.parquet(f"{path}/repaired_grid")
    after = spark.read.parquet(f"{path}/repaired_grid")
    measures = [c for c in after.columns if c not in ("station", "time")]
    reports = [
        ("gaps_before", quality.gap_report(before, ["station"])),
        ("gaps_after", quality.gap_report(after, ["station"])),
        ("nulls_before", quality.null_profile(before, ["station"], measures)),
        ("nulls_after", quality.null_profile(after, ["station"], measures)),
    ]
    for name, df in reports:
        df.write.parquet(f"{path}/{name}")
    wide = combined(spark, data_dir, grid=after)
    wide.write.parquet(f"{path}/combined")
    table = spark.read.parquet(f"{path}/combined")
    rain_era(table).write.parquet(f"{path}/combined_rain")
    return table
