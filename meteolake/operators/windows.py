"""Per-series window features: lags, differences, rolling statistics,
centred trends, event flags and expanding climatology.

Windows partition by series key and order by time.  Shifts count rows, so
hourly operators expect the regular grid of ``series.regularize``; there a
row offset equals an hour offset.  Bounded frames only: the one expanding
mean (climatology) partitions by key and day of year, which splits each
series into 366 small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "time"):
    return Window.partitionBy(*keys).orderBy(order)


def lag_columns(df: DataFrame, columns: Sequence[str], offsets: Sequence[int], keys: Sequence[str] = ("station",), order: str = "time", name: str = "{c}_lag_{k}") -> DataFrame:
    """Add ``columns`` x ``offsets`` lagged columns (0 repeats the value)."""
    w = series_window(keys, order)
    extra = [(F.col(c) if k == 0 else F.lag(c, k).over(w)).alias(name.format(c=c, k=k)) for c in columns for k in offsets]
    return df.select("*", *extra)


def rolling_mean_std(value: str, n: int, include_current: bool, keys: Sequence[str] = ("station",), order: str = "time") -> tuple[Column, Column]:
    """Trailing mean and sample deviation over ``n`` rows, ending at the
    current row or just before it; null unless all ``n`` rows exist and
    hold a value."""
    w = series_window(keys, order)
    frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
    full = F.count(F.col(value)).over(frame) == n
    return (
        F.when(full, F.avg(value).over(frame)),
        F.when(full, F.stddev_samp(value).over(frame)),
    )


def centered_mean(value: str, n: int, keys: Sequence[str] = ("station",), order: str = "date") -> Column:
    """Centred rolling mean over offsets -(n div 2) .. (n-1) div 2; null
    unless the whole window exists.  Apply to rows holding the value."""
    w = series_window(keys, order).rowsBetween(-(n // 2), (n - 1) // 2)
    return F.when(F.count(F.col(value)).over(w) == n, F.avg(value).over(w))


def recent_event_flag(value: str, n: int, keys: Sequence[str] = ("station",), order: str = "time") -> Column:
    """1 when the sum over the ``n`` rows before the current one is positive;
    0 when it is not, when fewer than ``n`` rows exist or one is missing."""
    w = series_window(keys, order).rowsBetween(-n, -1)
    full = F.count(F.col(value)).over(w) == n
    return F.when(full & (F.sum(value).over(w) > 0), 1).otherwise(0)


def expanding_climatology(value: str, by: Sequence[Column | str], keys: Sequence[str] = ("station",), order: str = "date") -> Column:
    """Mean of all earlier rows of the key sharing the ``by`` values (e.g.
    day of year); never uses the current row or later ones."""
    w = Window.partitionBy(*keys, *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.avg(value).over(w)
