"""Turning landed reports into clean per-station series.

Design notes for scale:

* Version resolution (latest or earliest landed row per key) is a single
  ``groupBy(keys).agg(max(struct), min(struct))``.  It is a plain aggregate,
  so Spark combines map-side before the shuffle: a key that holds millions of
  exact copies collapses inside each task, and the shuffle is spread over
  ``(station, time)`` rather than over ``station``.
* The hourly grid is built with one window per station (``lead`` of the
  hour index) and an ``explode`` of each gap, not with a join against a
  generated calendar.  Every later per-station window (fills, lags, rolling
  statistics) reuses that hash partitioning, so a station's grid is shuffled
  once.  One station's grid is bounded by its time span (at most 8,784 rows
  per year), whatever the number of raw reports, so per-station partitions
  stay small while the shuffle spreads over stations.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.scalars import (
    MEASURES,
    epoch_hours,
    epoch_micros,
    hours_to_time,
    missing_to_null,
    on_whole_hour,
)

CONTINUOUS = ("temp", "rhum", "wdir", "wspd", "pres", "cldc")
EVENTS_ZERO = ("prcp", "snwd", "coco")


def _struct(names: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in names])


def resolve_versions(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order_col: str | None = None,
    latest: bool = True,
    normalize_nan: bool = True,
) -> DataFrame:
    """One row per key.  With ``order_col``, the row with the greatest
    (``latest``) or smallest order value wins; without it all rows of a key
    compete.  Exact repeats count once; when distinct rows tie, the key's
    values are open (null).  Output: keys, values and, with ``order_col``,
    the winning order value.
    """
    vals = [missing_to_null(c).alias(c) if normalize_nan else F.col(c) for c in values]
    extra = [F.col(order_col)] if order_col else []
    base = df.select(*[F.col(k) for k in keys], *extra, *vals)
    m = _struct(values).alias("m")
    if order_col:
        k = epoch_micros(order_col) if latest else -epoch_micros(order_col)
        hi = F.max(F.struct(k.alias("k"), m)).alias("_hi")
        lo = F.min(F.struct((-k).alias("k"), m)).alias("_lo")
        order_agg = (F.max if latest else F.min)(order_col).alias(order_col)
        agg = base.groupBy(*keys).agg(hi, lo, order_agg)
        hi_m, lo_m = "_hi.m", "_lo.m"
    else:
        agg = base.groupBy(*keys).agg(F.max(m).alias("_hi"), F.min(m).alias("_lo"))
        hi_m, lo_m = "_hi", "_lo"
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"{hi_m}.{c}").eqNullSafe(F.col(f"{lo_m}.{c}"))
    out = [F.col(k) for k in keys]
    out += [F.when(same, F.col(f"{hi_m}.{c}")).alias(c) for c in values]
    if order_col:
        out.append(F.col(order_col))
    return agg.select(*out)


def hourly_series(obs: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per station, the whole-hour reports, one per time, from the latest
    landed version; NaN read as missing.  Columns: station, time, measures."""
    on_hour = obs.where(on_whole_hour("time"))
    out = resolve_versions(on_hour, ["station", "time"], measures, "ingested_at", latest=True)
    return out.drop("ingested_at")


def daily_series(daily: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """One row per station and date; exact repeats count once and differing
    repeats leave the date's values open.  NaN read as missing."""
    measures = list(measures or [c for c in daily.columns if c not in ("station", "date")])
    return resolve_versions(daily, ["station", "date"], measures)


def densify(df: DataFrame, keys: Sequence[str], index_col: str, step: int = 1) -> DataFrame:
    """Insert a row with null values for every missing step of an integer
    index between each key's first and last row.  Needs one row per
    ``(keys, index)``; indices must be multiples of ``step`` apart."""
    values = [c for c in df.columns if c not in keys and c != index_col]
    w = Window.partitionBy(*keys).orderBy(index_col)
    idx = F.col(index_col)
    x = df.withColumn("_next", F.lead(idx).over(w))
    stop = F.coalesce(F.col("_next") - F.lit(step), idx)
    x = x.withColumn("_fill", F.explode(F.sequence(idx, stop, F.lit(step).cast(df.schema[index_col].dataType))))
    return x.select(
        *[F.col(k) for k in keys],
        F.col("_fill").alias(index_col),
        *[F.when(F.col("_fill") == idx, F.col(c)).alias(c) for c in values],
    )


def regularize(series: DataFrame, keys: Sequence[str] = ("station",), time: str = "time") -> DataFrame:
    """Every whole hour from each key's first to last series hour; hours
    without a report hold nulls.  Idempotent."""
    cols = [c for c in series.columns if c not in keys and c != time]
    h = series.select(*keys, epoch_hours(time).alias("_h"), *cols)
    dense = densify(h, list(keys), "_h", 1)
    return dense.select(*keys, hours_to_time("_h").alias(time), *cols)


def _w(keys: Sequence[str], order: str, desc: bool = False):
    o = F.col(order).desc() if desc else F.col(order)
    return Window.partitionBy(*keys).orderBy(o)


def fill_forward(
    df: DataFrame, columns: Iterable[str], keys: Sequence[str] = ("station",), order: str = "time"
) -> DataFrame:
    """Carry the last earlier non-missing value forward, without limit."""
    past = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    cols = set(columns)
    return df.select(
        *[
            F.last(F.col(c), ignorenulls=True).over(past).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def fill_backward(
    df: DataFrame, columns: Iterable[str], keys: Sequence[str] = ("station",), order: str = "time"
) -> DataFrame:
    """Forward fill, then give leading gaps the first later value.  The
    leading value is the key's first non-missing value, read over the whole
    partition frame (computed once per partition, not per row)."""
    columns = list(columns)
    ff = fill_forward(df, columns, keys, order)
    whole = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_known = {c: F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).over(whole) for c in columns}
    return ff.select(
        *[F.coalesce(F.col(c), first_known[c]).alias(c) if c in first_known else F.col(c) for c in ff.columns]
    )


def interpolate_linear(
    df: DataFrame,
    columns: Iterable[str],
    keys: Sequence[str] = ("station",),
    position: str = "time",
    limit: int | None = None,
) -> DataFrame:
    """Linear interpolation by row position.

    ``position`` is a numeric column holding the row position (on a regular
    grid the hour index does).  Inside a gap from row i (value a) to row j
    (value b) the missing row k gets ``a + (b - a)(k - i)/(j - i)``; with a
    ``limit`` only the first ``limit`` rows of the gap are filled.  Leading
    gaps stay null; a trailing gap repeats the last value (its first
    ``limit`` rows with a limit).  The next known value comes from a window
    in descending order, so no frame ends at unbounded following.  Positions
    and values are plain columns, as structs would double the sorted rows, and
    a row's own value is not sorted again beside the last known one.
    """
    columns = list(columns)
    p = F.col(position)
    past = _w(keys, position).rowsBetween(Window.unboundedPreceding, 0)
    future = _w(keys, position, desc=True).rowsBetween(Window.unboundedPreceding, 0)

    def known(side, window, value):
        return [F.last(v, ignorenulls=True).over(window).alias(f"_{side}_{part}_{c}") for c in columns for part, v in (("p", F.when(value[c].isNotNull(), p)), ("v", value[c]))]

    x = df.select("*", *known("prev", past, {c: F.col(c) for c in columns})).drop(*columns)
    own = {c: F.when(F.col(f"_prev_p_{c}") == p, F.col(f"_prev_v_{c}")) for c in columns}
    x = x.select("*", *known("next", future, own))
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        prev_p, prev_v, next_p, next_v = (F.col(f"_{side}_{part}_{c}") for side in ("prev", "next") for part in "pv")
        dist = p - prev_p
        within = F.lit(True) if limit is None else dist <= F.lit(limit)
        slope_fill = prev_v + (next_v - prev_v) * dist / (next_p - prev_p)
        filled = (
            F.when(own[c].isNotNull(), own[c])
            .when(prev_p.isNull(), F.lit(None))
            .when(~within, F.lit(None))
            .when(next_p.isNull(), prev_v)
            .otherwise(slope_fill)
        )
        out.append(filled.cast("double").alias(c))
    return x.select(*out)


def impute_by_rules(
    grid: DataFrame,
    keys: Sequence[str] = ("station",),
    order: str = "time",
    zero_fill: Sequence[str] = EVENTS_ZERO,
    carry_forward: Sequence[str] = CONTINUOUS,
    gust: str | None = "wpgt",
    gust_fallback: str = "wspd",
) -> DataFrame:
    """Repair a regular grid by per-measure rules: zero for event measures,
    carry forward for continuous ones, then missing gust from the filled
    wind speed.  Event measures are zero-filled, never carried forward.
    Idempotent."""
    present = set(grid.columns)
    zero_fill = [c for c in zero_fill if c in present]
    carry_forward = [c for c in carry_forward if c in present]
    ff = fill_forward(grid, carry_forward, keys, order)
    out = []
    for c in ff.columns:
        if c in zero_fill:
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif gust and c == gust and gust_fallback in present:
            out.append(F.coalesce(F.col(c), F.col(gust_fallback)).alias(c))
        else:
            out.append(F.col(c))
    return ff.select(*out)


def dedupe_timestamps(obs: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per (station, time), off-grid times included, from the row
    landed first.  Values pass through unchanged, NaN included; distinct rows
    tying on the first landing time leave the key's measures open."""
    return resolve_versions(obs, ["station", "time"], measures, "ingested_at", latest=False, normalize_nan=False)


def row_position(df: DataFrame, keys: Sequence[str], order: str, name: str = "_pos") -> DataFrame:
    """Attach the 1-based row position within each key in ``order``."""
    return df.withColumn(name, F.row_number().over(_w(keys, order)))
