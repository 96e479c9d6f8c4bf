"""Days and hours, worked out so that the session's time zone never matters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickworth.config import DateWindow

_EPOCH = date(1970, 1, 1)
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def in_window(window: DateWindow, day: str = "data_date") -> Column:
    """Whether a date column lies in the window."""
    return F.expr(f"{day} >= DATE '{window.start}' AND {day} <= DATE '{window.end}'")


def timestamp_in_window(
    micros: Column, window: DateWindow, utc_offset_hours: float
) -> Column:
    """Whether a microsecond timestamp lies in the window at a fixed UTC offset, as a range that a scan can use."""
    first = (window.start - _EPOCH).days * _MICROS_PER_DAY - round(
        utc_offset_hours * _MICROS_PER_HOUR
    )
    return micros.between(first, first + window.length * _MICROS_PER_DAY - 1)


def to_local_date(micros: Column, utc_offset_hours: float) -> Column:
    """The calendar day of a microsecond timestamp at a fixed UTC offset."""
    midnight = _floor_to_multiple(
        micros + round(utc_offset_hours * _MICROS_PER_HOUR), _MICROS_PER_DAY
    )
    return F.date_from_unix_date(
        F.call_function("div", midnight, F.lit(_MICROS_PER_DAY)).cast("int")
    )


def hour_start(micros: Column) -> Column:
    """The start of the UTC hour that holds a microsecond timestamp."""
    return F.timestamp_micros(_floor_to_multiple(micros, _MICROS_PER_HOUR))


def _floor_to_multiple(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))
