"""Column helpers shared by every job.

All helpers return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 forms accepted for times held as text: a date, optionally followed
# by T or a blank and hh:mm[:ss[.fraction]], optionally followed by Z or +hh:mm.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"

EARTH_RADIUS_KM = 6371.0

# Markers some feeds use for a missing value.
MISSING_TEXT = ("\\N",)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; any other text gives NULL.

    Naive times are read as UTC (the session time zone is pinned to UTC by
    every job), offsets are converted, a bare date means midnight.
    """
    c = col_(c)
    minutes_only = F.substring(c, 17, 1).isin("Z", "+", "-")  # Spark needs seconds before an offset
    full = F.when(minutes_only, F.concat(F.substring(c, 1, 16), F.lit(":00"), F.substring(c, 17, 6))).otherwise(c)
    return F.when(c.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(full))


def utc_day_text(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp as yyyy-MM-dd text."""
    return F.date_format(col_(ts), "yyyy-MM-dd")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero by scaling to an integer first.

    Scaling then rounding to whole numbers gives the same result in Spark and
    in other SQL engines, where rounding a double to decimals directly can
    differ on binary edge cases such as 1.005.
    """
    c = col_(c).cast("double")
    if digits == 0:
        return F.round(c, 0)
    scale = float(10**digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that it never wins a comparison or an average."""
    c = col_(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def missing_to_null(c: Column | str, markers: tuple[str, ...] = MISSING_TEXT) -> Column:
    """Text markers for a missing value become NULL."""
    c = col_(c)
    return F.when(~c.isin(*markers) | c.isNull(), c)


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-blank text becomes NULL."""
    c = col_(c)
    return F.when(F.trim(c) != F.lit(""), c)


def non_empty(c: Column | str) -> Column:
    """True when the text is non-NULL and not empty."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole-and-fractional minutes from ``earlier`` to ``later``; NULL if either is NULL."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(60_000_000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(1_000_000.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6,371 km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def numeric_or_null(c: Column | str) -> Column:
    """Lenient numeric read: numbers pass, text that is not a number and NaN become NULL."""
    return nan_to_null(col_(c).try_cast("double"))


def upper_trim(c: Column | str) -> Column:
    return F.upper(F.trim(col_(c)))


def bool_true(c: Column | str) -> Column:
    """True only when the value is true; NULL counts as false."""
    return F.coalesce(col_(c), F.lit(False))


def rate(numerator_flag: Column) -> Column:
    """Mean of a boolean flag as 1.0/0.0 over its non-NULL values."""
    return F.avg(F.when(numerator_flag, F.lit(1.0)).when(~numerator_flag, F.lit(0.0)))
