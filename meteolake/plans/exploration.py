"""Exploratory profiles of the landed readings: missing values, coverage,
codes, gaps and calendar profiles of temperature and rain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import quality
from meteolake.operators.resample import box_stats, wet_flag
from meteolake.plans.inputs import DAILY_SERIES_SQL, SERIES_SQL, daily, series
from meteolake.sources.tables import observations, read_table

RAIN_ERA_DATE = dt.date(2022, 5, 26)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of missing values per station and measure, over
    the rows as landed."""
    return quality.null_profile(observations(spark, data_dir), ["station"])


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing values per station, calendar year and measure."""
    obs = observations(spark, data_dir).withColumn("year", F.year("time"))
    p = quality.null_profile(obs, ["station", "year"])
    return p.select("station", "year", "measure", "pct_missing")


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time each measure has a value, beside each station's
    first and last report."""
    return quality.coverage(observations(spark, data_dir), ["station"])


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the measures holding at least one value."""
    return quality.present_measures(observations(spark, data_dir), ["station"])


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct condition codes and cloud covers with row counts and the
    condition label."""
    d = quality.distinct_values(observations(spark, data_dir), ["coco", "cldc"])
    codes = read_table(spark, data_dir, "condition_codes")
    cond = (d["column_name"] == "coco") & (d["value"] == codes["code"].cast("double"))
    return d.join(codes, cond, "left").select("column_name", "value", "n_rows", "label")


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hourly steps, gap count and longest gap per station."""
    return quality.gap_report(observations(spark, data_dir), ["station"])


def missing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of each station's whole-hour grid with no report."""
    return quality.missing_timestamps(observations(spark, data_dir), ["station"])


def off_grid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report times off the whole hour, with their row counts."""
    return quality.off_grid_timestamps(observations(spark, data_dir), ["station"])


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily temperature per station and day of year."""
    d = daily(spark, data_dir).where(F.col("temp").isNotNull())
    return d.groupBy("station", F.dayofyear("date").alias("day_of_year")).agg(
        F.avg("temp").alias("mean_temp"), F.count(F.lit(1)).alias("n_days")
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly temperature per station, month and hour."""
    s = series(spark, data_dir).where(F.col("temp").isNotNull())
    return s.groupBy("station", F.month("time").alias("month"), F.hour("time").alias("hour")).agg(
        F.avg("temp").alias("mean_temp"), F.count(F.lit(1)).alias("n")
    )


def hour_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-month matrix of mean temperature per station.  The month list
    is given to the pivot, so no extra pass discovers it."""
    s = series(spark, data_dir).withColumn("_m", F.month("time"))
    p = s.groupBy("station", F.hour("time").alias("hour")).pivot("_m", list(range(1, 13))).agg(F.avg("temp"))
    return p.select("station", "hour", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of daily temperature per station and month."""
    d = daily(spark, data_dir).withColumn("month", F.month("date"))
    return box_stats(d, ["station", "month"], "temp")


def wet_share_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of wet days per station before and from 2022-05-26; missing
    precipitation counts as dry."""
    d = daily(spark, data_dir)
    era = F.when(F.col("date") < F.lit(RAIN_ERA_DATE), "before").otherwise("from")
    return d.groupBy("station", era.alias("era")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(wet_flag("prcp")).alias("wet_share")
    )


def wet_and_missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of wet days and of days without precipitation per station
    and year."""
    d = daily(spark, data_dir)
    return d.groupBy("station", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.lit(100.0) * F.avg(wet_flag("prcp"))).alias("pct_wet"),
        (F.lit(100.0) * F.avg(F.col("prcp").isNull().cast("double"))).alias("pct_missing"),
    )


def rain_total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation per station and calendar month, years pooled."""
    s = series(spark, data_dir)
    return s.groupBy("station", F.month("time").alias("month")).agg(
        F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("prcp_total")
    )


def rain_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of wet hours per station by month and by hour.  Both
    groupings come from one pass: each row is routed to its month and its
    hour bucket before a single aggregation."""
    s = series(spark, data_dir)
    routes = F.array(
        F.struct(F.lit("month").alias("grain"), F.month("time").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.hour("time").alias("bucket")),
    )
    x = s.select("station", wet_flag("prcp").alias("_wet"), F.explode(routes).alias("_r"))
    return x.groupBy("station", F.col("_r.grain").alias("grain"), F.col("_r.bucket").alias("bucket")).agg(
        (F.lit(100.0) * F.avg("_wet")).alias("pct_wet")
    )



# Reference SQL (DuckDB) of the profiles above, over views named after the
# landed tables.
_MEAS = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "tsun", "cldc", "coco")
_UNION_MEASURES = " UNION ALL ".join(f"SELECT '{m}' AS measure" for m in _MEAS)

NULL_PROFILE_SQL = f"""
SELECT o.station, m.measure, count(*) AS n_rows,
  count(*) FILTER (WHERE CASE m.measure {" ".join(f"WHEN '{c}' THEN {c} IS NULL OR isnan({c})" for c in _MEAS)} END) AS n_missing,
  100.0 * count(*) FILTER (WHERE CASE m.measure {" ".join(f"WHEN '{c}' THEN {c} IS NULL OR isnan({c})" for c in _MEAS)} END) / count(*) AS pct_missing
FROM observations o CROSS JOIN ({_UNION_MEASURES}) m
GROUP BY o.station, m.measure
"""

GAP_REPORT_SQL = """
WITH h AS (SELECT DISTINCT station, time FROM observations WHERE time = date_trunc('hour', time)),
d AS (SELECT station, date_diff('hour', lag(time) OVER (PARTITION BY station ORDER BY time), time) AS dist FROM h)
SELECT station, count(*) AS n_hours,
  coalesce(sum(dist - 1) FILTER (WHERE dist > 1), 0) AS missing_steps,
  count(*) FILTER (WHERE dist > 1) AS n_gaps,
  coalesce(max(dist) FILTER (WHERE dist > 1), 0) AS longest_gap_hours
FROM d GROUP BY station
"""

MISSING_TIMESTAMPS_SQL = """
WITH h AS (SELECT DISTINCT station, time FROM observations WHERE time = date_trunc('hour', time)),
g AS (SELECT station, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM h GROUP BY station)
SELECT station, time FROM g ANTI JOIN h USING (station, time)
"""

OFF_GRID_TIMESTAMPS_SQL = """
SELECT station, time, count(*) AS n_rows FROM observations
WHERE time <> date_trunc('hour', time) GROUP BY station, time
"""

DIURNAL_PROFILE_SQL = "WITH " + SERIES_SQL + """
SELECT station, month(time) AS month, hour(time) AS hour, avg(temp) AS mean_temp, count(*) AS n
FROM series WHERE temp IS NOT NULL GROUP BY ALL
"""

RAIN_TOTAL_BY_MONTH_SQL = "WITH " + SERIES_SQL + """
SELECT station, month(time) AS month, coalesce(sum(prcp), 0) AS prcp_total FROM series GROUP BY ALL
"""

RAIN_FREQUENCY_SQL = "WITH " + SERIES_SQL + """
SELECT station, 'month' AS grain, month(time) AS bucket, 100.0 * count(*) FILTER (WHERE prcp > 0) / count(*) AS pct_wet
FROM series GROUP BY ALL
UNION ALL
SELECT station, 'hour', hour(time), 100.0 * count(*) FILTER (WHERE prcp > 0) / count(*) FROM series GROUP BY ALL
"""

SEASONAL_PROFILE_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT station, dayofyear(date) AS day_of_year, avg(temp) AS mean_temp, count(*) AS n_days
FROM daily WHERE temp IS NOT NULL GROUP BY ALL
"""

MONTHLY_BOX_STATS_SQL = "WITH " + DAILY_SERIES_SQL + """,
v AS (SELECT station, month(date) AS month, temp FROM daily WHERE temp IS NOT NULL),
q AS (SELECT station, month, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.5) AS median,
        quantile_cont(temp, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.station, q.month, q1, median, q3, q3 - q1 AS iqr,
  min(temp) FILTER (WHERE temp >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(temp) FILTER (WHERE temp <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE temp < q1 - 1.5 * (q3 - q1) OR temp > q3 + 1.5 * (q3 - q1)) AS n_outliers,
  count(*) AS n
FROM q JOIN v USING (station, month) GROUP BY q.station, q.month, q1, median, q3
"""

WET_SHARE_BY_ERA_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT station, CASE WHEN date < DATE '2022-05-26' THEN 'before' ELSE 'from' END AS era,
  count(*) AS n_days, avg(CASE WHEN prcp > 0 THEN 1.0 ELSE 0.0 END) AS wet_share
FROM daily GROUP BY ALL
"""

WET_AND_MISSING_BY_YEAR_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT station, year(date) AS year, count(*) AS n_days,
  100.0 * count(*) FILTER (WHERE prcp > 0) / count(*) AS pct_wet,
  100.0 * count(*) FILTER (WHERE prcp IS NULL) / count(*) AS pct_missing
FROM daily GROUP BY ALL
"""
