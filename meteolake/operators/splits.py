"""Chronological train / validation / test splits, as a ``split`` column.

Splits are labels, not separate DataFrames, so one scan feeds training and
scoring and the splits are disjoint by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_rows_split(keys: Sequence[str], order: str, n_test: int) -> Column:
    """'test' for each key's last ``n_test`` rows in ``order``, else 'train'."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return F.when(F.row_number().over(w) <= n_test, "test").otherwise("train")


def last_duration_split(keys: Sequence[str], date: str, days: int) -> Column:
    """'test' when the date is later than the key's last date minus ``days``."""
    last = F.max(date).over(Window.partitionBy(*keys))
    return F.when(F.col(date) > F.date_sub(last, days), "test").otherwise("train")


def last_hours_split(keys: Sequence[str], time: str, hours: int) -> Column:
    """'test' when the time is later than the key's last time minus ``hours``."""
    last = F.max(time).over(Window.partitionBy(*keys))
    return F.when(F.col(time) > last - F.make_dt_interval(F.lit(0), F.lit(hours)), "test").otherwise("train")


def three_way_split(df: DataFrame, keys: Sequence[str], order: str, n_test: int, fit_fraction: float = 0.9) -> DataFrame:
    """Last ``n_test`` rows test; of the n earlier rows the first
    floor(fraction * n) fit and the rest validate."""
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    whole = Window.partitionBy(*keys)
    x = df.withColumn("_rd", F.row_number().over(desc)).withColumn("_n", F.count(F.lit(1)).over(whole))
    n_train = F.greatest(F.col("_n") - n_test, F.lit(0))
    pos = F.col("_n") - F.col("_rd") + 1
    split = (
        F.when(F.col("_rd") <= n_test, "test")
        .when(pos <= F.floor(n_train * F.lit(fit_fraction)), "fit")
        .otherwise("validation")
    )
    return x.withColumn("split", split).drop("_rd", "_n")


def standardize(df: DataFrame, keys: Sequence[str], columns: Sequence[str], train: Column, prefix: str = "z_") -> DataFrame:
    """Z-scores from the mean and population deviation of the training rows
    of each key; null when the value is missing, there is no training value
    or the deviation is 0."""
    w = Window.partitionBy(*keys)
    out = df
    for c in columns:
        tv = F.when(train, F.col(c))
        mean = F.avg(tv).over(w)
        sd = F.stddev_pop(tv).over(w)
        out = out.withColumn(f"{prefix}{c}", F.when(sd > 0, (F.col(c) - mean) / sd))
    return out
