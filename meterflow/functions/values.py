"""Null-safe numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so aggregates skip it instead of turning into NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_divide(num: Column, den: Column) -> Column:
    """Division that gives null for a zero or null divisor (ANSI mode would raise)."""
    return F.try_divide(num, den)
