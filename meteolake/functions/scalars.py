"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.  Times are
``TIMESTAMP_NTZ`` throughout; bucketing uses whole-hour arithmetic from the
Unix epoch instead of ``date_trunc``, which would return a zoned timestamp.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hourly measures of a weather report, in their table order.
MEASURES = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "tsun", "cldc", "coco")

# Daily report measures (daily cloud cover is a percentage).
DAILY_MEASURES = ("temp", "tmin", "tmax", "rhum", "prcp", "snwd", "wspd", "wpgt", "pres", "tsun", "cldc")

HOUR_US = 3_600_000_000
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """NaN and null both mean missing; fold NaN into null."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_present(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def epoch_micros(t) -> Column:
    """Microseconds since the epoch, from zone-free date and clock parts
    (``timestampdiff`` would pass through the session time zone)."""
    t = col(t)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(HOUR_US)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )


def epoch_hours(t) -> Column:
    """Whole hours since the epoch, floored (the hour a reading falls in)."""
    return F.floor(epoch_micros(t) / F.lit(HOUR_US)).cast("long")


def hours_to_time(h) -> Column:
    """The timestamp ``h`` whole hours after the epoch (zone-free)."""
    return F.expr(EPOCH) + F.make_dt_interval(F.lit(0), col(h).cast("int"))


def on_whole_hour(t) -> Column:
    """True when minutes, seconds and fractions are all zero."""
    return F.pmod(epoch_micros(t), F.lit(HOUR_US)) == 0


def bucket_start(t, hours: int, offset_hours: int = 0) -> Column:
    """Start of the left-closed bucket of ``hours`` hours aligned to midnight
    plus ``offset_hours`` (e.g. 12-hour periods from 06:00 use offset 6)."""
    h = epoch_hours(t) - offset_hours
    return hours_to_time(F.floor(h / hours) * hours + offset_hours)


def day_number(d) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(col(d))


def calendar_parts(t) -> list[Column]:
    """Year, month, day, day of year of a timestamp or date."""
    t = col(t)
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.dayofyear(t).alias("day_of_year"),
    ]


def cyclical(x, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi x / period``."""
    angle = F.lit(2.0 * math.pi) * col(x) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def wind_components(degrees, null_as_zero: bool = False) -> tuple[Column, Column]:
    d = col(degrees)
    if null_as_zero:
        d = F.coalesce(d, F.lit(0.0))
    r = F.radians(d)
    return F.sin(r), F.cos(r)


def dew_point(temp, rhum) -> Column:
    """Approximate dew point: ``temp - (100 - rhum) / 5``."""
    return col(temp) - (F.lit(100.0) - col(rhum)) / F.lit(5.0)


def humidity_pressure_ratio(rhum, pres) -> Column:
    return F.try_divide(col(rhum), col(pres) + F.lit(1e-5))


def time_of_day_bin(hour) -> Column:
    h = col(hour)
    return (
        F.when(h < 6, "Night").when(h < 12, "Morning").when(h < 18, "Day").otherwise("Evening")
    )


def is_day_hour(hour) -> Column:
    """Day is hours 6-17 as stored; night is 18-5."""
    h = col(hour)
    return (h >= 6) & (h <= 17)


def night_date(t) -> Column:
    """The date a night hour belongs to, dated by its evening: hours 0-5
    belong to the previous date."""
    t = col(t)
    return F.when(F.hour(t) < 6, F.date_sub(F.to_date(t), 1)).otherwise(F.to_date(t))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0) -> Column:
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def neighbor_rain_sum(*cols) -> Column:
    """Row-wise sum of neighbour precipitation, missing read as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col(c), F.lit(0.0))
    return total


def null_safe_all_equal(a_cols, b_cols) -> Column:
    cond = F.lit(True)
    for a, b in zip(a_cols, b_cols):
        cond = cond & col(a).eqNullSafe(col(b))
    return cond


def period_label(t) -> tuple[Column, Column]:
    """Day (06-17 h) or night (18-05 h) of a timestamp, and the start of
    that period: 06:00 of the date for day hours, 18:00 of the evening the
    night began for night hours."""
    t = col(t)
    h = F.hour(t)
    day = (h >= 6) & (h <= 17)
    start_date = F.when(h < 6, F.date_sub(F.to_date(t), 1)).otherwise(F.to_date(t))
    start = F.make_timestamp_ntz(F.year(start_date), F.month(start_date), F.dayofmonth(start_date), F.when(day, F.lit(6)).otherwise(F.lit(18)), F.lit(0), F.lit(0))
    return F.when(day, F.lit("day")).otherwise(F.lit("night")), start


# Coefficients of rational approximations to the normal quantile function
# (Wichura, algorithm AS 241, 1988), from the constant term up: for the middle,
# the tails and the far tails, numerator and denominator each.
_QUANTILE_MIDDLE = (
    (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3),
    (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3, 2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3),
)
_QUANTILE_TAIL = (
    (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4),
    (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1, 1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9),
)
_QUANTILE_FAR = (
    (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7),
    (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2, 7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15),
)


def _ratio(coefficients, x: Column) -> Column:
    value = []
    for terms in coefficients:
        total = F.lit(terms[-1])
        for c in reversed(terms[:-1]):
            total = total * x + F.lit(c)
        value.append(total)
    return value[0] / value[1]


def normal_quantile(p) -> Column:
    """Standard normal quantile of a probability; null outside (0, 1)."""
    p = col(p)
    q = p - 0.5
    r = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    tail = F.when(r <= 5, _ratio(_QUANTILE_TAIL, r - 1.6)).otherwise(_ratio(_QUANTILE_FAR, r - 5.0))
    middle = q * _ratio(_QUANTILE_MIDDLE, F.lit(0.180625) - q * q)
    return F.when((p > 0) & (p < 1), F.when(F.abs(q) <= 0.425, middle).otherwise(F.signum(q) * tail))
