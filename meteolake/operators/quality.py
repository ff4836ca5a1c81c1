"""Data-quality profiles: missing values, coverage, codes, gaps.

Each profile is one grouped aggregate over the scan (partial aggregation
before the shuffle) followed by an ``unpivot`` of the per-measure results,
so the raw table is read once whatever the number of measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.scalars import MEASURES, epoch_hours, hours_to_time, is_present, on_whole_hour


def null_profile(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows, missing count and missing percentage per key and measure
    (null and NaN are both missing)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(~is_present(m)).alias(m) for m in measures]
    wide = df.groupBy(*keys).agg(*aggs)
    long = wide.unpivot([*keys, "n_rows"], list(measures), "measure", "n_missing")
    return long.select(
        *keys,
        "measure",
        "n_rows",
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("pct_missing"),
    )


def coverage(df: DataFrame, keys: Sequence[str], time: str = "time", measures: Sequence[str] = MEASURES) -> DataFrame:
    """First and last time each measure holds a value, beside the key's first
    and last time over all rows."""
    aggs = [F.min(time).alias("first_time"), F.max(time).alias("last_time")]
    for m in measures:
        t = F.when(is_present(m), F.col(time))
        aggs += [F.struct(F.min(t).alias("first"), F.max(t).alias("last")).alias(m)]
    wide = df.groupBy(*keys).agg(*aggs)
    long = wide.unpivot([*keys, "first_time", "last_time"], list(measures), "measure", "span")
    return long.select(
        *keys,
        "measure",
        F.col("span.first").alias("first_value_time"),
        F.col("span.last").alias("last_value_time"),
        "first_time",
        "last_time",
    )


def present_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Measures with at least one value per key, with their value count;
    measures empty throughout a key are dropped."""
    wide = df.groupBy(*keys).agg(*[F.count_if(is_present(m)).alias(m) for m in measures])
    long = wide.unpivot(list(keys), list(measures), "measure", "n_values")
    return long.where(F.col("n_values") > 0).select(*keys, "measure", F.col("n_values").cast("long").alias("n_values"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of coded columns with their row counts; null and NaN
    together form one missing value, shown as null."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"))
                    for c in columns
                ]
            )
        ).alias("s")
    )
    return stacked.groupBy("s.column_name", "s.value").agg(F.count(F.lit(1)).alias("n_rows"))


def gap_report(df: DataFrame, keys: Sequence[str], time: str = "time") -> DataFrame:
    """Per key over the distinct whole-hour times: hour count, missing steps,
    gap count and the longest distance in hours (0 without a gap)."""
    hours = df.where(on_whole_hour(time)).select(*keys, epoch_hours(time).alias("_h")).distinct()
    w = Window.partitionBy(*keys).orderBy("_h")
    d = hours.withColumn("_d", F.col("_h") - F.lag("_h").over(w))
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.coalesce(F.sum(F.when(F.col("_d") > 1, F.col("_d") - 1)), F.lit(0)).cast("long").alias("missing_steps"),
        F.count_if(F.col("_d") > 1).cast("long").alias("n_gaps"),
        F.coalesce(F.max(F.when(F.col("_d") > 1, F.col("_d"))), F.lit(0)).cast("long").alias("longest_gap_hours"),
    )


def missing_timestamps(df: DataFrame, keys: Sequence[str], time: str = "time") -> DataFrame:
    """Hours of each key's whole-hour grid without a row.  The gaps are
    expanded from adjacent distinct hours, so no full calendar is built and
    no anti-join is needed."""
    hours = df.where(on_whole_hour(time)).select(*keys, epoch_hours(time).alias("_h")).distinct()
    w = Window.partitionBy(*keys).orderBy("_h")
    d = hours.withColumn("_n", F.lead("_h").over(w)).where(F.col("_n") - F.col("_h") > 1)
    x = d.select(*keys, F.explode(F.sequence(F.col("_h") + 1, F.col("_n") - 1)).alias("_m"))
    return x.select(*keys, hours_to_time("_m").alias(time))


def off_grid_timestamps(df: DataFrame, keys: Sequence[str], time: str = "time") -> DataFrame:
    """Distinct times not on a whole hour, with their row counts."""
    return df.where(~on_whole_hour(time)).groupBy(*keys, time).agg(F.count(F.lit(1)).alias("n_rows"))
