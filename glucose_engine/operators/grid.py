"""Slots of the regular time grid.

A slot is an integer index: minutes since 1970-01-01 divided by the step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucose_engine.functions.timecols import epoch_micros, from_epoch_micros

MICROS_PER_MINUTE = 60_000_000


def slot_micros(step_minutes: int) -> int:
    return step_minutes * MICROS_PER_MINUTE


def slot_floor(ts: Column | str, step_minutes: int) -> Column:
    """Index of the slot containing ``ts`` (floor)."""
    return F.floor(epoch_micros(ts) / F.lit(slot_micros(step_minutes))).cast("long")


def slot_ceil(ts: Column | str, step_minutes: int) -> Column:
    """Index of the first slot at or after ``ts``."""
    return F.ceil(epoch_micros(ts) / F.lit(slot_micros(step_minutes))).cast("long")


def on_slot(ts: Column | str, step_minutes: int) -> Column:
    """True when ``ts`` lies exactly on a slot boundary."""
    return F.pmod(epoch_micros(ts), F.lit(slot_micros(step_minutes))) == 0


def slot_time(idx: Column | str, step_minutes: int) -> Column:
    c = F.col(idx) if isinstance(idx, str) else idx
    return from_epoch_micros(c * F.lit(slot_micros(step_minutes)))
