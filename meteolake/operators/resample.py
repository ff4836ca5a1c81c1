"""Grouped aggregations over series: resampling, daily summaries, period
means and calendar profiles.

All of them are grouped aggregates, so Spark aggregates partially inside
each scan task before shuffling on the group key.  Where empty buckets must
appear, the aggregated buckets are densified per station (a window over
buckets, which are few per station), not joined to a generated calendar.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.scalars import epoch_hours, hours_to_time, is_day_hour
from meteolake.operators.series import densify


def resample(
    series: DataFrame,
    hours: int,
    measures: Mapping[str, str],
    keys: Sequence[str] = ("station",),
    time: str = "time",
    offset_hours: int = 0,
    out_col: str = "bucket_start",
    fill_empty: bool = True,
) -> DataFrame:
    """Left-closed buckets of ``hours`` hours starting at midnight plus
    ``offset_hours``.  ``measures`` maps column to ``mean`` or ``sum``
    (a sum of no values is null).  With ``fill_empty`` every bucket between
    a key's first and last one appears, empty ones null."""
    h = epoch_hours(time)
    b = F.floor((h - offset_hours) / hours) * hours + offset_hours
    aggs = []
    for c, how in measures.items():
        if how == "mean":
            aggs.append(F.avg(c).alias(c))
        elif how == "sum":
            aggs.append(F.sum(c).alias(c))
        else:
            raise ValueError(f"unknown aggregate {how!r}")
    out = series.groupBy(*keys, b.cast("long").alias("_b")).agg(*aggs)
    if fill_empty:
        out = densify(out, list(keys), "_b", hours)
    return out.select(*keys, hours_to_time("_b").alias(out_col), *measures.keys())


def daily_aggregate(
    series: DataFrame,
    aggs: Sequence[Column],
    keys: Sequence[str] = ("station",),
    time: str = "time",
    fill_empty: bool = False,
) -> DataFrame:
    """Per key and date aggregates; with ``fill_empty`` every date between a
    key's first and last date appears (aggregates null there)."""
    out = series.groupBy(*keys, F.to_date(time).alias("date")).agg(*aggs)
    if fill_empty:
        names = [c for c in out.columns if c not in (*keys, "date")]
        d = out.select(*keys, F.unix_date("date").cast("long").alias("_d"), *names)
        d = densify(d, list(keys), "_d", 1)
        out = d.select(*keys, F.date_from_unix_date(F.col("_d").cast("int")).alias("date"), *names)
    return out


def day_night_means(series: DataFrame, column: str = "temp", keys: Sequence[str] = ("station",), time: str = "time", anchor: str = "evening") -> DataFrame:
    """Day (hours 6-17) and night mean per date.  The night of a date is
    dated by ``anchor``: ``evening`` = 18-23 of D and 0-5 of D+1,
    ``morning`` = 18-23 of D-1 and 0-5 of D, ``calendar`` = 0-5 and 18-23
    of D.  One row per key and date having a day or night row."""
    t = F.col(time)
    hour = F.hour(t)
    d = F.to_date(t)
    day = is_day_hour(hour)
    if anchor == "evening":
        date = F.when(hour < 6, F.date_sub(d, 1)).otherwise(d)
    elif anchor == "morning":
        date = F.when(hour >= 18, F.date_add(d, 1)).otherwise(d)
    elif anchor == "calendar":
        date = d
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    return series.groupBy(*keys, date.alias("date")).agg(
        F.avg(F.when(day, F.col(column))).alias("day_temp"),
        F.avg(F.when(~day, F.col(column))).alias("night_temp"),
    )


def day_night_all_anchors(series: DataFrame, column: str = "temp", keys: Sequence[str] = ("station",), time: str = "time") -> DataFrame:
    """Day and night means under all three night anchors in one pass: each
    row is routed to the dates and anchors it belongs to, then one
    aggregation shuffles the routed rows."""
    t = F.col(time)
    hour = F.hour(t)
    d = F.to_date(t)
    day = is_day_hour(hour)
    v = F.col(column)
    routes = F.array(
        F.struct(F.lit("evening").alias("anchor"), F.when(hour < 6, F.date_sub(d, 1)).otherwise(d).alias("date")),
        F.struct(F.lit("morning").alias("anchor"), F.when(hour >= 18, F.date_add(d, 1)).otherwise(d).alias("date")),
        F.struct(F.lit("calendar").alias("anchor"), d.alias("date")),
    )
    # Day hours are dated identically under every anchor.
    x = series.select(*keys, day.alias("_day"), v.alias("_v"), F.explode(routes).alias("_r"))
    return x.groupBy(*keys, F.col("_r.date").alias("date"), F.col("_r.anchor").alias("anchor")).agg(
        F.avg(F.when(F.col("_day"), F.col("_v"))).alias("day_temp"),
        F.avg(F.when(~F.col("_day"), F.col("_v"))).alias("night_temp"),
        F.count_if(F.col("_day")).alias("_n_day"),
    )


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles (linear interpolation at p(n-1)), 1.5 IQR whiskers, outlier
    and value counts per group.  The quartiles are a window aggregate over
    the group, so the whisker pass reuses the same partitioning."""
    x = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(*keys)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    x = x.withColumn("_q", q)
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col(value)
    return x.groupBy(*keys).agg(
        F.first(q1).alias("q1"),
        F.first(med).alias("median"),
        F.first(q3).alias("q3"),
        F.first(iqr).alias("iqr"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).cast("long").alias("n_outliers"),
        F.count(v).alias("n"),
    )


def wet_flag(prcp, threshold: float = 0.0) -> Column:
    """1 when precipitation is strictly above the threshold; missing is dry."""
    return F.when(F.coalesce(F.col(prcp) > threshold, F.lit(False)), 1).otherwise(0)
