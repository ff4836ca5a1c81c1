"""Building blocks of the supervised feature tables: time-exact shifts on
an hour index, period targets and snapshot selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.scalars import epoch_hours
from meteolake.operators.resample import day_night_means

HOUR_INDEX = "_h"


def with_hour_index(df: DataFrame, time: str = "time") -> DataFrame:
    return df.withColumn(HOUR_INDEX, epoch_hours(time))


def hour_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(HOUR_INDEX)


def at_offset(value: str, hours: int, keys: Sequence[str]) -> Column:
    """Value ``hours`` hours away (negative = earlier) on the same key, null
    when no row holds that hour.  A range frame on the hour index, so holes
    in the rows never shift the result."""
    return F.first(F.col(value)).over(hour_window(keys).rangeBetween(hours, hours))


def trailing(value: str, hours: int, keys: Sequence[str], include_current: bool) -> tuple[Column, Column, Column]:
    """Mean, sample deviation and count of non-missing values over the
    ``hours`` hours ending at (or just before) the current hour."""
    w = hour_window(keys)
    frame = w.rangeBetween(1 - hours, 0) if include_current else w.rangeBetween(-hours, -1)
    return F.avg(value).over(frame), F.stddev_samp(value).over(frame), F.count(F.col(value)).over(frame)


def full_trailing(value: str, hours: int, keys: Sequence[str], include_current: bool) -> tuple[Column, Column]:
    mean, std, n = trailing(value, hours, keys, include_current)
    return F.when(n == hours, mean), F.when(n == hours, std)


def period_targets(grid: DataFrame, keys: Sequence[str] = ("station",), column: str = "temp") -> DataFrame:
    """Long table (keys, date, period, target): the day (6-17 h of D) and
    night (18-23 h of D, 0-5 h of D+1) mean of ``column``."""
    dn = day_night_means(grid, column, keys, anchor="evening")
    long = dn.unpivot([*keys, "date"], ["day_temp", "night_temp"], "_p", "target")
    return long.select(*keys, "date", F.regexp_replace("_p", "_temp", "").alias("period"), "target")


def snapshot_period(time: str = "time") -> Column:
    """Period whose snapshot a row is: 05:00 opens the day, 17:00 the night."""
    h = F.hour(time)
    return F.when(h == 5, "day").when(h == 17, "night")


def drop_any_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(columns) if columns else None)
