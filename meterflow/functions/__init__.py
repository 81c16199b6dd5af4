"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from meterflow.functions.timefuncs import (
    calendar_columns,
    cyclical_columns,
    hour_index,
    hour_start,
    parse_iso_time,
    parse_packed_time,
)
from meterflow.functions.values import nan_to_null, safe_divide

__all__ = [
    "calendar_columns", "cyclical_columns", "hour_index", "hour_start",
    "parse_iso_time", "parse_packed_time", "nan_to_null", "safe_divide",
]
