"""Shared inputs of the query plans: the clean series, grids and the
combined wide table, each built lazily from the landed tables in a data
directory.  Nothing is materialised here; Catalyst sees one plan per query
and pushes filters (e.g. the 2018 start) down to the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.scalars import calendar_parts
from meteolake.operators.joins import align_stations
from meteolake.operators.series import daily_series, hourly_series, impute_by_rules, regularize
from meteolake.sources.tables import daily_observations, observations, read_table, station_links

MODEL_START = dt.datetime(2018, 1, 1)
RAIN_ERA_START = dt.datetime(2022, 5, 26)

# Measures the combined table keeps for the target and for each neighbour.
TARGET_MEASURES = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "cldc", "coco")
NEIGHBOR_MEASURES = ("temp", "pres", "prcp", "wspd", "rhum", "wdir")


def ts(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-hour series, latest landed version per station and hour."""
    return hourly_series(observations(spark, data_dir))


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular hourly grid of every station."""
    return regularize(series(spark, data_dir))


def filled_grid(spark: SparkSession, data_dir: str, start: dt.datetime | None = MODEL_START) -> DataFrame:
    """Each station's repaired hourly grid from ``start``: regularised, then
    imputed by rules; sunshine is dropped."""
    s = series(spark, data_dir)
    if start is not None:
        s = s.where(F.col("time") >= ts(start))
    return impute_by_rules(regularize(s)).drop("tsun")


def archive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired hourly grid of the archive's stations, which report over several years."""
    s = hourly_series(read_table(spark, data_dir, "hourly_archive"))
    return impute_by_rules(regularize(s.where(F.col("time") >= ts(MODEL_START)))).drop("tsun")


def archive_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series of the archive's stations."""
    return daily_series(read_table(spark, data_dir, "daily_archive"))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series, one row per station and date."""
    return daily_series(daily_observations(spark, data_dir))


def combined(spark: SparkSession, data_dir: str, start: dt.datetime | None = MODEL_START, grid: DataFrame | None = None) -> DataFrame:
    """The combined wide table: every link target's repaired grid aligned
    with its neighbours' grids on time, plus calendar parts.  ``grid`` is
    the repaired grid when the caller already has it."""
    g = filled_grid(spark, data_dir, start) if grid is None else grid
    wide = align_stations(g, station_links(spark, data_dir), TARGET_MEASURES, NEIGHBOR_MEASURES)
    return wide.select("*", *calendar_parts("time"))


def rain_era(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("time") >= ts(RAIN_ERA_START))



def _nan_free(cols) -> str:
    return ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in cols)


_M = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "tsun", "cldc", "coco")
_DM = ("temp", "tmin", "tmax", "rhum", "prcp", "snwd", "wspd", "wpgt", "pres", "tsun", "cldc")

# Reference SQL (DuckDB) of the hourly series: whole-hour rows, latest landed
# version per (station, time), distinct ties leave the hour's values open.
SERIES_SQL = f"""
obs_on_hour AS (
  SELECT station, time, ingested_at, {_nan_free(_M)}
  FROM observations WHERE time = date_trunc('hour', time)
),
obs_latest AS (
  SELECT DISTINCT station, time, {", ".join(_M)}
  FROM (SELECT *, max(ingested_at) OVER (PARTITION BY station, time) AS mx FROM obs_on_hour)
  WHERE ingested_at = mx
),
series AS (
  SELECT station, time, {", ".join(f"CASE WHEN count(*) = 1 THEN any_value({c}) END AS {c}" for c in _M)}
  FROM obs_latest GROUP BY station, time
)"""

# Reference SQL (DuckDB) of the regular hourly grid built on SERIES_SQL.
GRID_SQL = SERIES_SQL + """,
grid_hours AS (
  SELECT station, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time
  FROM series GROUP BY station
),
grid AS (
  SELECT h.station, h.time, s.* EXCLUDE (station, time)
  FROM grid_hours h LEFT JOIN series s ON s.station = h.station AND s.time = h.time
)"""

# Reference SQL (DuckDB) of the daily series: one row per station and date,
# differing repeats leave the date's values open.
DAILY_SERIES_SQL = f"""
daily_distinct AS (
  SELECT DISTINCT station, date, {_nan_free(_DM)} FROM daily_observations
),
daily AS (
  SELECT station, date, {", ".join(f"CASE WHEN count(*) = 1 THEN any_value({c}) END AS {c}" for c in _DM)}
  FROM daily_distinct GROUP BY station, date
)"""
