"""Aligning stations with their neighbours and attaching context rows.

Every join here is an equi-join on ``(key, time)`` or ``(key, date)``:
those keys spread evenly over the cluster even when one station holds far
more rows than the others.  Neighbour links are a small dimension; Spark's
adaptive execution broadcasts them when their measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.scalars import hours_to_time, epoch_hours

ROLES = ("west", "east", "north", "south")


def align_stations(
    series: DataFrame,
    links: DataFrame,
    target_measures: Sequence[str],
    neighbor_measures: Sequence[str],
    roles: Sequence[str] = ROLES,
    time: str = "time",
) -> DataFrame:
    """Full outer alignment of each link target with its neighbours on time:
    one row per target and time present at the target or any neighbour;
    neighbour columns are suffixed ``_<role>``.  Implemented as a union of
    role-tagged rows and one conditional aggregation on (target, time), so
    its width does not grow with the number of stations.  Rows are dealt by
    target while they are narrow; windows over a target need no other shuffle."""
    measures = list(dict.fromkeys([*target_measures, *neighbor_measures]))
    targets = links.select(F.col("target").alias("_t")).distinct()
    own = series.join(targets, series["station"] == targets["_t"]).select(
        F.col("_t").alias("target"), F.col(time), F.lit("self").alias("role"), *measures
    )
    ln = links.where(F.col("role").isin(list(roles))).select(
        F.col("target").alias("_t"), F.col("neighbor").alias("_n"), F.col("role").alias("_r")
    )
    nb = series.join(ln, series["station"] == ln["_n"]).select(
        F.col("_t").alias("target"), F.col(time), F.col("_r").alias("role"), *measures
    )
    tagged = own.unionByName(nb).repartition("target")
    aggs = [F.max(F.when(F.col("role") == "self", F.col(m))).alias(m) for m in target_measures]
    for r in roles:
        aggs += [F.max(F.when(F.col("role") == r, F.col(m))).alias(f"{m}_{r}") for m in neighbor_measures]
    return tagged.groupBy("target", time).agg(*aggs)


def snapshot_asof(grid: DataFrame, values: Sequence[str], keys: Sequence[str] = ("station",), time: str = "time") -> DataFrame:
    """For the eight 3-hour buckets of every grid date, the snapshot row of
    the bucket's period: 03:00 of D for day buckets (06-15 h), 15:00 of D
    for the night of D (buckets 18 and 21 h of D, 00 and 03 h of D+1).
    An equi-join on (key, snapshot time) replaces the as-of search."""
    dates = grid.select(*keys, F.to_date(time).alias("_d")).distinct()
    b = dates.select(*keys, "_d", F.explode(F.sequence(F.lit(0), F.lit(21), F.lit(3))).alias("_bh"))
    is_day = (F.col("_bh") >= 6) & (F.col("_bh") <= 15)
    d0 = F.unix_date("_d").cast("long") * 24
    snap_h = F.when(is_day, d0 + 3).when(F.col("_bh") >= 18, d0 + 15).otherwise(d0 - 24 + 15)
    b = b.select(
        *keys,
        hours_to_time(d0 + F.col("_bh")).alias("bucket_start"),
        is_day.cast("int").alias("is_day"),
        hours_to_time(snap_h).alias("snapshot_time"),
    )
    g = grid.select(*[F.col(k).alias(f"_g_{k}") for k in keys], F.col(time).alias("_gt"), *[F.col(v).alias(f"snap_{v}") for v in values])
    cond = [b[k] == g[f"_g_{k}"] for k in keys] + [b["snapshot_time"] == g["_gt"]]
    return b.join(g, cond, "left").select(*keys, "bucket_start", "is_day", "snapshot_time", *[f"snap_{v}" for v in values])


def attach_previous_day(grid: DataFrame, daily: DataFrame, keys: Sequence[str] = ("station",), time: str = "time") -> DataFrame:
    """Join each hourly row to the daily row of the previous date (past
    values only)."""
    d = daily.withColumnRenamed("date", "_prev_date")
    for k in keys:
        d = d.withColumnRenamed(k, f"_k_{k}")
    g = grid.withColumn("_prev_date", F.date_sub(F.to_date(time), 1))
    cond = [g[k] == d[f"_k_{k}"] for k in keys] + [g["_prev_date"] == d["_prev_date"]]
    out = g.join(d, cond, "left")
    return out.drop("_prev_date", *[f"_k_{k}" for k in keys])


def shift_hours(df: DataFrame, hours: int, time: str = "time") -> DataFrame:
    """The same rows with ``time`` moved ``hours`` later (for time-keyed
    self-joins on irregular series)."""
    return df.withColumn(time, hours_to_time(epoch_hours(time) + hours))
