"""Resampling and daily / period summaries of the hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.scalars import MEASURES
from meteolake.operators.resample import daily_aggregate, day_night_all_anchors, resample, wet_flag
from meteolake.plans.inputs import SERIES_SQL, series


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour means of every measure, empty buckets present as nulls."""
    return resample(series(spark, data_dir), 3, {m: "mean" for m in MEASURES})


def daily_summary_table(s: DataFrame, fill_empty: bool = True) -> DataFrame:
    out = daily_aggregate(
        s,
        [
            F.avg("temp").alias("temp_mean"),
            F.min("temp").alias("temp_min"),
            F.max("temp").alias("temp_max"),
            F.stddev_samp("temp").alias("temp_std"),
            F.avg("rhum").alias("rhum_mean"),
            F.avg("pres").alias("pres_mean"),
            F.avg("wspd").alias("wspd_mean"),
            F.sum("prcp").alias("prcp_sum"),
        ],
        fill_empty=fill_empty,
    )
    return out.withColumn("prcp_sum", F.coalesce(F.col("prcp_sum"), F.lit(0.0)))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature statistics, rain total and mean humidity, pressure
    and wind for every date from each station's first to last."""
    return daily_summary_table(series(spark, data_dir))


def first_last_aggs(column: str = "temp", time: str = "time"):
    v = F.col(column)
    known_t = F.when(v.isNotNull(), F.col(time))
    last_known = F.max_by(v, known_t)
    return [
        F.max_by(v, F.col(time)).alias(f"last_row_{column}"),
        last_known.alias(f"last_{column}"),
        (last_known - F.min_by(v, known_t)).alias(f"{column}_change"),
    ]


def daily_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last row's temperature, last known temperature and first-to-last
    change per station and date."""
    return daily_aggregate(series(spark, data_dir), first_last_aggs())


def band_aggs(column: str = "temp", time: str = "time"):
    h = F.hour(time)
    ev = F.avg(F.when(h.between(20, 23), F.col(column)))
    mo = F.avg(F.when(h.between(6, 9), F.col(column)))
    return [ev.alias("evening_temp"), mo.alias("morning_temp"), (ev - mo).alias("evening_morning_diff")]


def hour_band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evening (20-23 h) and morning (6-9 h) mean temperature and their
    difference per station and date."""
    return daily_aggregate(series(spark, data_dir), band_aggs())


def day_night_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and night mean temperature per date under the evening, morning
    and calendar ways of dating a night."""
    return day_night_all_anchors(series(spark, data_dir)).drop("_n_day")


HALF_DAY_MEASURES = {"temp": "mean", "pres": "mean", "rhum": "mean", "wspd": "mean", "cldc": "mean", "prcp": "sum"}


def half_day_table(s: DataFrame, measures=None) -> DataFrame:
    out = resample(s, 12, measures or HALF_DAY_MEASURES, offset_hours=6, out_col="period_start")
    return out.withColumn("is_day", (F.hour("period_start") == 6).cast("int"))


def half_day_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-hour periods from 06:00 and 18:00: five means, rain total and
    a day flag; every period from the first to the last is present."""
    out = half_day_table(series(spark, data_dir))
    return out.select("station", "period_start", "is_day", "temp", "pres", "rhum", "wspd", "cldc", "prcp")


def rain_label_table(s: DataFrame, keys=("station",), time: str = "time") -> DataFrame:
    d = s.groupBy(*keys, F.to_date(time).alias("date")).agg(F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("prcp_sum"))
    d = d.withColumn("rain_today", wet_flag("prcp_sum"))
    w = Window.partitionBy(*keys).orderBy("date")
    nxt_date = F.lead("date").over(w)
    nxt = F.lead("rain_today").over(w)
    return d.withColumn("rain_tomorrow", F.when(nxt_date == F.date_add("date", 1), nxt))


def rain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain today and rain tomorrow per station and date from hourly
    precipitation."""
    return rain_label_table(series(spark, data_dir))


# Reference SQL (DuckDB) of the aggregate queries.
_MEAS = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "tsun", "cldc", "coco")

RESAMPLE_MEAN_SQL = "WITH " + SERIES_SQL + f""",
b AS (SELECT station, date_trunc('day', time) + to_hours(hour(time) // 3 * 3) AS bucket_start,
        {", ".join(f"avg({c}) AS {c}" for c in _MEAS)} FROM series GROUP BY ALL),
g AS (SELECT station, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 3 HOUR)) AS bucket_start FROM b GROUP BY station)
SELECT g.station, g.bucket_start, {", ".join(f"b.{c}" for c in _MEAS)}
FROM g LEFT JOIN b ON b.station = g.station AND b.bucket_start = g.bucket_start
"""

DAILY_SUMMARY_SQL = "WITH " + SERIES_SQL + """,
d AS (SELECT station, CAST(time AS DATE) AS date, avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max,
        stddev_samp(temp) AS temp_std, avg(rhum) AS rhum_mean, avg(pres) AS pres_mean, avg(wspd) AS wspd_mean,
        coalesce(sum(prcp), 0) AS prcp_sum FROM series GROUP BY ALL),
g AS (SELECT station, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d GROUP BY station)
SELECT g.station, g.date, temp_mean, temp_min, temp_max, temp_std, rhum_mean, pres_mean, wspd_mean, coalesce(prcp_sum, 0) AS prcp_sum
FROM g LEFT JOIN d ON d.station = g.station AND d.date = g.date
"""

DAILY_FIRST_LAST_SQL = "WITH " + SERIES_SQL + """
SELECT station, CAST(time AS DATE) AS date, arg_max_null(temp, time) AS last_row_temp,
  arg_max(temp, time) FILTER (WHERE temp IS NOT NULL) AS last_temp,
  arg_max(temp, time) FILTER (WHERE temp IS NOT NULL) - arg_min(temp, time) FILTER (WHERE temp IS NOT NULL) AS temp_change
FROM series GROUP BY ALL
"""

HOUR_BAND_MEANS_SQL = "WITH " + SERIES_SQL + """
SELECT station, CAST(time AS DATE) AS date,
  avg(temp) FILTER (WHERE hour(time) BETWEEN 20 AND 23) AS evening_temp,
  avg(temp) FILTER (WHERE hour(time) BETWEEN 6 AND 9) AS morning_temp,
  avg(temp) FILTER (WHERE hour(time) BETWEEN 20 AND 23) - avg(temp) FILTER (WHERE hour(time) BETWEEN 6 AND 9) AS evening_morning_diff
FROM series GROUP BY ALL
"""

DAY_NIGHT_MEANS_SQL = "WITH " + SERIES_SQL + """,
r AS (
  SELECT station, a.anchor, temp, hour(time) BETWEEN 6 AND 17 AS is_day,
    CASE WHEN hour(time) BETWEEN 6 AND 17 THEN CAST(time AS DATE)
         WHEN a.anchor = 'evening' AND hour(time) < 6 THEN CAST(time AS DATE) - 1
         WHEN a.anchor = 'morning' AND hour(time) >= 18 THEN CAST(time AS DATE) + 1
         ELSE CAST(time AS DATE) END AS date
  FROM series CROSS JOIN (SELECT unnest(['evening', 'morning', 'calendar']) AS anchor) a
)
SELECT station, date, anchor, avg(temp) FILTER (WHERE is_day) AS day_temp, avg(temp) FILTER (WHERE NOT is_day) AS night_temp
FROM r GROUP BY ALL
"""

HALF_DAY_PERIODS_SQL = "WITH " + SERIES_SQL + """,
p AS (SELECT station, time_bucket(INTERVAL 12 HOUR, time, TIMESTAMP '2000-01-01 06:00:00') AS period_start,
        avg(temp) AS temp, avg(pres) AS pres, avg(rhum) AS rhum, avg(wspd) AS wspd, avg(cldc) AS cldc, sum(prcp) AS prcp
      FROM series GROUP BY ALL),
g AS (SELECT station, unnest(generate_series(min(period_start), max(period_start), INTERVAL 12 HOUR)) AS period_start FROM p GROUP BY station)
SELECT g.station, g.period_start, CASE WHEN hour(g.period_start) = 6 THEN 1 ELSE 0 END AS is_day, temp, pres, rhum, wspd, cldc, prcp
FROM g LEFT JOIN p ON p.station = g.station AND p.period_start = g.period_start
"""

RAIN_LABELS_SQL = "WITH " + SERIES_SQL + """,
d AS (SELECT station, CAST(time AS DATE) AS date, coalesce(sum(prcp), 0) AS prcp_sum FROM series GROUP BY ALL)
SELECT a.station, a.date, a.prcp_sum, CASE WHEN a.prcp_sum > 0 THEN 1 ELSE 0 END AS rain_today,
  CASE WHEN b.prcp_sum IS NULL THEN NULL WHEN b.prcp_sum > 0 THEN 1 ELSE 0 END AS rain_tomorrow
FROM d a LEFT JOIN d b ON b.station = a.station AND b.date = a.date + 1
"""
