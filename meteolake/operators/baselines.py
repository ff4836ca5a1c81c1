"""Naive forecasters: persistence, climatology profiles, trend-plus-season
decomposition and seeded random draws.

Profiles are small grouped aggregates joined back on (key, calendar part);
trends are ``regr_slope`` / ``regr_intercept`` aggregates per series.  Random
draws come from a hash of (seed, key, date), so they do not depend on
partitioning and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO53 = float(2**53)


def hashed_uniform(seed: int, *cols) -> Column:
    """Uniform in (0, 1) from a 64-bit hash of the seed and the columns."""
    h = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2**53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def hashed_normal(seed: int, *cols) -> Column:
    """Standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = hashed_uniform(seed, F.lit("u1"), *cols)
    u2 = hashed_uniform(seed, F.lit("u2"), *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def trend_fit(train: DataFrame, keys: Sequence[str], y: str, x: str, min_distinct_x: int = 2) -> DataFrame:
    """Least-squares line y = a + b x per series; series with fewer than
    ``min_distinct_x`` distinct x values are left out."""
    fit = train.where(F.col(y).isNotNull()).groupBy(*keys).agg(
        F.regr_intercept(y, x).alias("_a"),
        F.regr_slope(y, x).alias("_b"),
        F.count_distinct(x).alias("_nx"),
    )
    return fit.where(F.col("_nx") >= min_distinct_x).drop("_nx")


def lookup(df: DataFrame, profile: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Attach a profile keyed by ``on``."""
    return df.join(profile, list(on), how)
