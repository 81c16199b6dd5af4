"""Time parsing and calendar expressions.

Readings carry wall-clock times without zone, so everything here produces
``timestamp_ntz`` and never goes through the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A packed reading time: exactly 14 ASCII digits, yyyyMMddHHmmss.
PACKED_TIME_REGEX = r"^[0-9]{14}\z"
# A requested forecast hour: yyyy-MM-dd HH:mm:ss.
ISO_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _build(c: Column, regex: str, starts: tuple[int, int, int, int, int, int]) -> Column:
    parts = [F.substring(c, start, 4 if i == 0 else 2).cast("int") for i, start in enumerate(starts)]
    ts = F.try_make_timestamp_ntz(*parts)
    # make_timestamp rolls second 60 into the next minute; a real time never has it.
    return F.when(c.rlike(regex) & (parts[5] < 60), ts)


def parse_packed_time(c: str | Column) -> Column:
    """``yyyyMMddHHmmss`` to timestamp_ntz; null unless it is a real calendar time."""
    return _build(_col(c), PACKED_TIME_REGEX, (1, 5, 7, 9, 11, 13))


def parse_iso_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz; null unless it is a real calendar time."""
    return _build(_col(c), ISO_TIME_REGEX, (1, 6, 9, 12, 15, 18))


def hour_start(c: str | Column) -> Column:
    """Start of the clock hour holding ``c`` (a tumbling one-hour window, NTZ kept)."""
    return F.window(_col(c), "1 hour").start


def hour_index(c: str | Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a timestamp_ntz, for range frames on time."""
    return F.timestamp_diff("HOUR", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), _col(c))


def calendar_columns(c: str | Column = "dt") -> dict[str, Column]:
    """hour, dow (Monday 0), date, is_weekend (0/1) and month of a timestamp."""
    t = _col(c)
    dow = F.weekday(t)
    return {
        "hour": F.hour(t).cast("int"),
        "dow": dow.cast("int"),
        "date": F.to_date(t),
        "is_weekend": dow.isin(5, 6).cast("int"),
        "month": F.month(t).cast("int"),
    }


def cyclical_columns(hour: str | Column = "hour", period: float = 24.0,
                     prefix: str = "hour") -> dict[str, Column]:
    """Sine and cosine of ``2*pi*hour/period``."""
    angle = F.lit(2 * math.pi / period) * _col(hour)
    return {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}
