"""Time helpers for naive (``timestamp_ntz``) wall-clock timestamps."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal, made from text so that no time zone can shift it."""
    text = value if isinstance(value, str) else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), _c(col))


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 (floor) of a wall-clock time."""
    return F.floor(epoch_micros(col) / F.lit(1_000_000)).cast("long")


def from_epoch_micros(col: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", col, ntz(_EPOCH))


def floor_to_minutes(col: Column | str, minutes: int) -> Column:
    """The wall-clock time floored to a multiple of ``minutes`` since midnight 1970-01-01."""
    step = minutes * 60 * 1_000_000
    micros = epoch_micros(col)
    return from_epoch_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def minute_of_day(col: Column | str) -> Column:
    c = _c(col)
    return (F.hour(c) * 60 + F.minute(c)).cast("int")


def time_sin(col: Column | str) -> Column:
    """Sine of the time of day on a 24-hour circle."""
    return F.sin(F.lit(2.0 * math.pi) * minute_of_day(col) / F.lit(1440.0))


def time_cos(col: Column | str) -> Column:
    """Cosine of the time of day on a 24-hour circle."""
    return F.cos(F.lit(2.0 * math.pi) * minute_of_day(col) / F.lit(1440.0))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds floor-divided by 60; negative when end precedes start; null with a null bound."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(60_000_000)).cast("int")
