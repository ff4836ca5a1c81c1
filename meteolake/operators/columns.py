"""Table-level building blocks of the feature and baseline jobs: date
slices, column selection and coercion, constant and fallback fills, lead
targets and lagged trends, profile lookups, target attachment and spatial
gradients.  Each is one projection, filter or equi-join, so Catalyst can
push it down or fuse it with its neighbours."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def time_slice(df: DataFrame, start: dt.date | dt.datetime | None = None, end: dt.date | dt.datetime | None = None, time: str = "time") -> DataFrame:
    """Rows with ``start <= time <= end``; either end may be open.  A plain
    filter on the column, so it reaches the Parquet scan."""
    out = df
    kind = df.schema[time].dataType
    for bound, op in ((start, "ge"), (end, "le")):
        if bound is None:
            continue
        lit = F.lit(bound).cast(kind)
        out = out.where(F.col(time) >= lit if op == "ge" else F.col(time) <= lit)
    return out


def select_available(df: DataFrame, keys: Sequence[str], wanted: Sequence[str], suffix: str | None = None) -> DataFrame:
    """The keys plus the wanted columns that exist, in the wanted order,
    optionally renamed ``<column>_<suffix>``."""
    have = [c for c in wanted if c in df.columns]
    return df.select(*keys, *[F.col(c).alias(f"{c}_{suffix}" if suffix else c) for c in have])


def numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Numeric columns outside ``exclude``; string columns are coerced to
    double (values that do not parse become null); other types are dropped.
    Excluded columns are kept as they are."""
    cols = []
    for f in df.schema.fields:
        if f.name in exclude:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, _NUMERIC):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).try_cast("double").alias(f.name))
    return df.select(*cols)


def fill_constant(df: DataFrame, value: float = 0.0, columns: Sequence[str] | None = None, matching: str | None = None) -> DataFrame:
    """Nulls (and NaN) replaced by ``value`` in the named columns, in the
    columns whose names contain ``matching``, or in every numeric column."""
    if columns is None:
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
        columns = [c for c in numeric if matching is None or matching in c]
    targets = set(columns)
    return df.select(
        *[
            F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(value).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in targets
            else F.col(c)
            for c in df.columns
        ]
    )


def fill_from_column(df: DataFrame, column: str, fallback: str) -> DataFrame:
    """Missing ``column`` values take ``fallback`` of the same row (e.g. a
    missing gust takes the wind speed)."""
    missing = F.col(column).isNull() | F.isnan(F.col(column).cast("double"))
    return df.withColumn(column, F.when(missing, F.col(fallback)).otherwise(F.col(column)))


def lead_target(column: str, horizon: int, keys: Sequence[str] = ("station",), order: str = "time") -> Column:
    """The value ``horizon`` rows ahead within each key."""
    return F.lead(column, horizon).over(Window.partitionBy(*keys).orderBy(order))


def lagged_trend(column: str, keys: Sequence[str] = ("station",), order: str = "time") -> Column:
    """Lag 1 minus lag 2: the last observed change, excluding the current
    row."""
    w = Window.partitionBy(*keys).orderBy(order)
    return F.lag(column, 1).over(w) - F.lag(column, 2).over(w)


def profile_lookup(df: DataFrame, profile: DataFrame, on: Sequence[str], value: str, default: float | None = None, out: str | None = None) -> DataFrame:
    """``df`` with the profile's ``value`` for its calendar keys ``on`` (one
    or two), or ``default`` where the profile has no entry.  The profile
    has one row per key combination."""
    p = profile.select(*[F.col(k).alias(f"_p_{k}") for k in on], F.col(value).alias("_p_value"))
    cond = [df[k] == p[f"_p_{k}"] for k in on]
    res = df.join(p, cond, "left")
    looked = F.coalesce(F.col("_p_value"), F.lit(default)) if default is not None else F.col("_p_value")
    return res.withColumn(out or value, looked).drop("_p_value", *[f"_p_{k}" for k in on])


def attach_target(features: DataFrame, target: DataFrame, on: Sequence[str], label: str, drop_null: bool = True) -> DataFrame:
    """Inner join of a feature table with its label on ``on``; rows whose
    label is missing are dropped unless ``drop_null`` is false."""
    out = features.join(target.select(*on, label), list(on))
    if drop_null:
        out = out.where(F.col(label).isNotNull() & ~F.isnan(F.col(label).cast("double")))
    return out


def spatial_gradients(wide: DataFrame, measures: Sequence[str], roles: Sequence[str]) -> DataFrame:
    """``diff_<measure>_<role>`` = neighbour minus target for each measure
    and neighbour role of an aligned wide table."""
    return wide.select(
        "*", *[(F.col(f"{m}_{r}") - F.col(m)).alias(f"diff_{m}_{r}") for r in roles for m in measures]
    )
