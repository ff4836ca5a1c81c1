"""Window features, snapshots, alignment and chronological splits of the
station series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.joins import ROLES, align_stations as align, attach_previous_day, snapshot_asof as asof
from meteolake.operators.splits import last_duration_split, last_rows_split, standardize as zscore, three_way_split
from meteolake.operators.windows import (
    centered_mean as centred,
    expanding_climatology as climatology,
    lag_columns,
    recent_event_flag as event_flag,
    rolling_mean_std,
)
from meteolake.plans.inputs import DAILY_SERIES_SQL, GRID_SQL, SERIES_SQL, daily, grid, series
from meteolake.sources.tables import station_links

ALIGN_MEASURES = ("temp", "pres", "prcp", "wspd", "rhum", "wdir")


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and pressure 1, 3 and 24 hours earlier on the grid."""
    g = grid(spark, data_dir).select("station", "time", "temp", "pres")
    return lag_columns(g, ["temp", "pres"], [1, 3, 24])


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3-hour (with the current hour) and 24-hour (before it)
    temperature mean and sample deviation."""
    g = grid(spark, data_dir)
    m3, s3 = rolling_mean_std("temp", 3, include_current=True)
    m24, s24 = rolling_mean_std("temp", 24, include_current=False)
    return g.select("station", "time", m3.alias("mean_3h"), s3.alias("std_3h"), m24.alias("mean_24h"), s24.alias("std_24h"))


def _centred_on_present(df: DataFrame, value: str, n: int, name: str) -> DataFrame:
    """Centred mean over the rows holding ``value``: partitioning also by
    presence keeps the missing rows out of every window, with no join."""
    present = F.col(value).isNotNull()
    x = df.withColumn("_p", present)
    return x.withColumn(name, F.when(present, centred(value, n, ["station", "_p"], "date"))).drop("_p")


def centered_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 365-row temperature trend and 30-row precipitation trend."""
    d = daily(spark, data_dir).select("station", "date", "temp", "prcp")
    d = _centred_on_present(d, "temp", 365, "temp_trend_365")
    d = _centred_on_present(d, "prcp", 30, "prcp_trend_30")
    return d.select("station", "date", "temp_trend_365", "prcp_trend_30")


def recent_event_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain in the previous 6 or 12 grid hours."""
    g = grid(spark, data_dir)
    return g.select("station", "time", event_flag("prcp", 6).alias("rain_6h"), event_flag("prcp", 12).alias("rain_12h"))


def expanding_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature of all earlier daily rows on the same day of year."""
    d = daily(spark, data_dir)
    return d.select("station", "date", "temp", climatology("temp", [F.dayofyear("date")]).alias("climatology"))


def snapshot_rows(g: DataFrame, hour: int, values, offsets, keys=("station",)) -> DataFrame:
    """Rows at a fixed hour beside lagged values; the offsets are grid rows,
    i.e. hours, so this works across midnight for any hour."""
    x = lag_columns(g, list(values), list(offsets), keys, name="{c}__{k}")
    return x.where(F.hour("time") == hour)


def snapshot_at_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """05:00 readings beside those one and three hours earlier."""
    g = grid(spark, data_dir)
    x = snapshot_rows(g, 5, ["temp", "pres"], [1, 3])
    return x.select(
        "station",
        F.to_date("time").alias("date"),
        F.col("temp").alias("temp_s"),
        F.col("pres").alias("pres_s"),
        F.col("rhum").alias("rhum_s"),
        F.col("temp__1").alias("temp_1h"),
        F.col("pres__1").alias("pres_1h"),
        F.col("temp__3").alias("temp_3h"),
        F.col("pres__3").alias("pres_3h"),
    )


def attach_daily_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous day's temperature mean, min, max and count on every grid
    hour."""
    g = grid(spark, data_dir).select("station", "time", "temp")
    d = g.groupBy("station", F.to_date("time").alias("date")).agg(
        F.avg("temp").alias("prev_temp_mean"),
        F.min("temp").alias("prev_temp_min"),
        F.max("temp").alias("prev_temp_max"),
        F.count("temp").alias("prev_temp_count"),
    )
    out = attach_previous_day(g, d)
    return out.withColumn("prev_temp_count", F.coalesce(F.col("prev_temp_count"), F.lit(0)).cast("long"))


def snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 3-hour bucket with its period's snapshot readings."""
    return asof(grid(spark, data_dir), ["temp", "pres", "rhum"])


def common_timestamps(spark: SparkSession, data_dir: str, role: str = "west") -> DataFrame:
    """Hours at which a target and its ``role`` neighbour both report a
    temperature, with both values."""
    s = series(spark, data_dir).where(F.col("temp").isNotNull()).select("station", "time", "temp")
    links = station_links(spark, data_dir).where(F.col("role") == role).select("target", "neighbor")
    t = s.join(links, s["station"] == links["target"]).select("target", "neighbor", "time", "temp")
    n = s.select(F.col("station").alias("neighbor"), "time", F.col("temp").alias(f"temp_{role}"))
    return t.join(n, ["neighbor", "time"]).select("target", "time", "temp", f"temp_{role}")


def align_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer alignment of each target with its four neighbours."""
    s = series(spark, data_dir)
    return align(s, station_links(spark, data_dir), ALIGN_MEASURES, ALIGN_MEASURES, ROLES)


def holdout_last_rows(spark: SparkSession, data_dir: str, n_test: int = 365) -> DataFrame:
    """The last 365 daily rows of each station are the test set."""
    d = daily(spark, data_dir)
    return d.select("station", "date", last_rows_split(["station"], "date", n_test).alias("split"))


def holdout_last_duration(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Split day-night target rows at the station's last date minus 365 days."""
    from meteolake.plans.features import day_night_target_table

    t = day_night_target_table(series(spark, data_dir))
    return t.select("station", "date", last_duration_split(["station"], "date", days).alias("split"))


def validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 365 rows test, first 90% of the rest fit, the remainder validate."""
    d = daily(spark, data_dir).select("station", "date")
    return three_way_split(d, ["station"], "date", 365).select("station", "date", "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of daily temperature, humidity, pressure and wind from the
    training rows' statistics."""
    d = daily(spark, data_dir).withColumn("_split", last_rows_split(["station"], "date", 365))
    z = zscore(d, ["station"], ["temp", "rhum", "pres", "wspd"], F.col("_split") == "train")
    return z.select("station", "date", "z_temp", "z_rhum", "z_pres", "z_wspd")



# Reference SQL (DuckDB) of the window and alignment queries.
LAGS_SQL = "WITH " + GRID_SQL + """
SELECT station, time, temp, pres,
  lag(temp, 1) OVER w AS temp_lag_1, lag(temp, 3) OVER w AS temp_lag_3, lag(temp, 24) OVER w AS temp_lag_24,
  lag(pres, 1) OVER w AS pres_lag_1, lag(pres, 3) OVER w AS pres_lag_3, lag(pres, 24) OVER w AS pres_lag_24
FROM grid WINDOW w AS (PARTITION BY station ORDER BY time)
"""

ROLLING_STATS_SQL = "WITH " + GRID_SQL + """
SELECT station, time,
  CASE WHEN count(temp) OVER w3 = 3 THEN avg(temp) OVER w3 END AS mean_3h,
  CASE WHEN count(temp) OVER w3 = 3 THEN stddev_samp(temp) OVER w3 END AS std_3h,
  CASE WHEN count(temp) OVER w24 = 24 THEN avg(temp) OVER w24 END AS mean_24h,
  CASE WHEN count(temp) OVER w24 = 24 THEN stddev_samp(temp) OVER w24 END AS std_24h
FROM grid WINDOW w3 AS (PARTITION BY station ORDER BY time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
  w24 AS (PARTITION BY station ORDER BY time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

RECENT_EVENT_FLAG_SQL = "WITH " + GRID_SQL + """
SELECT station, time,
  CASE WHEN count(prcp) OVER w6 = 6 AND sum(prcp) OVER w6 > 0 THEN 1 ELSE 0 END AS rain_6h,
  CASE WHEN count(prcp) OVER w12 = 12 AND sum(prcp) OVER w12 > 0 THEN 1 ELSE 0 END AS rain_12h
FROM grid WINDOW w6 AS (PARTITION BY station ORDER BY time ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
  w12 AS (PARTITION BY station ORDER BY time ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
"""

EXPANDING_CLIMATOLOGY_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT station, date, temp, avg(temp) OVER (PARTITION BY station, dayofyear(date) ORDER BY date
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS climatology
FROM daily
"""

CENTERED_MEAN_SQL = "WITH " + DAILY_SERIES_SQL + """,
t AS (SELECT station, date, CASE WHEN count(*) OVER w = 365 THEN avg(temp) OVER w END AS temp_trend_365
      FROM daily WHERE temp IS NOT NULL
      WINDOW w AS (PARTITION BY station ORDER BY date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)),
p AS (SELECT station, date, CASE WHEN count(*) OVER w = 30 THEN avg(prcp) OVER w END AS prcp_trend_30
      FROM daily WHERE prcp IS NOT NULL
      WINDOW w AS (PARTITION BY station ORDER BY date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING))
SELECT d.station, d.date, t.temp_trend_365, p.prcp_trend_30
FROM daily d LEFT JOIN t USING (station, date) LEFT JOIN p USING (station, date)
"""

SNAPSHOT_AT_HOUR_SQL = "WITH " + GRID_SQL + """
SELECT a.station, CAST(a.time AS DATE) AS date, a.temp AS temp_s, a.pres AS pres_s, a.rhum AS rhum_s,
  b.temp AS temp_1h, b.pres AS pres_1h, c.temp AS temp_3h, c.pres AS pres_3h
FROM grid a
LEFT JOIN grid b ON b.station = a.station AND b.time = a.time - INTERVAL 1 HOUR
LEFT JOIN grid c ON c.station = a.station AND c.time = a.time - INTERVAL 3 HOUR
WHERE hour(a.time) = 5
"""

ATTACH_DAILY_CONTEXT_SQL = "WITH " + GRID_SQL + """,
d AS (SELECT station, CAST(time AS DATE) AS date, avg(temp) AS m, min(temp) AS lo, max(temp) AS hi, count(temp) AS n FROM grid GROUP BY ALL)
SELECT g.station, g.time, g.temp, d.m AS prev_temp_mean, d.lo AS prev_temp_min, d.hi AS prev_temp_max, coalesce(d.n, 0) AS prev_temp_count
FROM grid g LEFT JOIN d ON d.station = g.station AND d.date = CAST(g.time AS DATE) - 1
"""

COMMON_TIMESTAMPS_SQL = "WITH " + SERIES_SQL + """
SELECT l.target, a.time, a.temp, b.temp AS temp_west
FROM station_links l JOIN series a ON a.station = l.target JOIN series b ON b.station = l.neighbor AND b.time = a.time
WHERE l.role = 'west' AND a.temp IS NOT NULL AND b.temp IS NOT NULL
"""

ALIGN_STATIONS_SQL = "WITH " + SERIES_SQL + """,
tagged AS (
  SELECT s.station AS target, s.time, 'self' AS role, s.temp, s.pres, s.prcp, s.wspd, s.rhum, s.wdir
  FROM series s WHERE s.station IN (SELECT target FROM station_links)
  UNION ALL
  SELECT l.target, s.time, l.role, s.temp, s.pres, s.prcp, s.wspd, s.rhum, s.wdir
  FROM series s JOIN station_links l ON l.neighbor = s.station
)
SELECT target, time,
""" + ",\n".join(
    f"  max({m}) FILTER (WHERE role = '{r}') AS {m if r == 'self' else m + '_' + r}"
    for r in ("self", "west", "east", "north", "south")
    for m in ("temp", "pres", "prcp", "wspd", "rhum", "wdir")
) + """
FROM tagged GROUP BY target, time
"""

HOLDOUT_LAST_ROWS_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT station, date, CASE WHEN row_number() OVER (PARTITION BY station ORDER BY date DESC) <= 365 THEN 'test' ELSE 'train' END AS split
FROM daily
"""

VALIDATION_TAIL_SQL = "WITH " + DAILY_SERIES_SQL + """,
r AS (SELECT station, date, row_number() OVER (PARTITION BY station ORDER BY date DESC) AS rd,
        count(*) OVER (PARTITION BY station) AS n FROM daily)
SELECT station, date, CASE WHEN rd <= 365 THEN 'test'
  WHEN n - rd + 1 <= floor(0.9 * greatest(n - 365, 0)) THEN 'fit' ELSE 'validation' END AS split
FROM r
"""

STANDARDIZE_SQL = "WITH " + DAILY_SERIES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY date DESC) > 365 AS tr FROM daily),
s AS (SELECT station, """ + ", ".join(
    f"avg({c}) FILTER (WHERE tr) AS m_{c}, stddev_pop({c}) FILTER (WHERE tr) AS s_{c}" for c in ("temp", "rhum", "pres", "wspd")
) + """ FROM r GROUP BY station)
SELECT r.station, r.date, """ + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS z_{c}" for c in ("temp", "rhum", "pres", "wspd")
) + """
FROM r JOIN s USING (station)
"""
