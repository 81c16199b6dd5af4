"""Hourly rollups of raw readings.

Two levels, as the plant reports them: the mean power of each meter in each
clock hour, then per site the sum of its registered meters' hourly means.
The first level is a partial-plus-final hash aggregate, so a meter that sends
a large share of all rows is combined map-side before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import hour_start


def hourly_by_series(valid: DataFrame, keys: Sequence[str] = ("module",),
                     value: str = "activePower", time_col: str = "dt",
                     out: str = "hourly_pow") -> DataFrame:
    """Mean of ``value`` per key and clock hour ``[h, h+1)``, labelled by the hour start.

    Null values are skipped; an hour whose values are all null gives null.
    Hours without readings are absent.
    """
    return hourly_channels(valid, {out: value}, keys, time_col)


def hourly_channels(valid: DataFrame, channels: Mapping[str, str],
                    keys: Sequence[str] = ("module",), time_col: str = "dt") -> DataFrame:
    """Hourly means of several channels at once: ``{output: input column}``."""
    return (valid.select(*keys, hour_start(time_col).alias("dt"), *set(channels.values()))
            .groupBy(*keys, "dt")
            .agg(*[F.avg(src).alias(dst) for dst, src in channels.items()]))


def registered(hourly: DataFrame, equipment: DataFrame, key: str = "module",
               group: str = "site") -> DataFrame:
    """Hourly meter rows of registered meters, tagged with their site.

    The tag must match exactly; variant spellings stay out.  The registry is
    small next to the hourly series, and Spark broadcasts it only while its
    measured size is under the broadcast threshold, else joins by shuffle.
    """
    reg = equipment.select(F.col(key), F.col(group)).where(F.col(key).isNotNull())
    return hourly.join(reg, key, "inner")


def hourly_site_total(hourly: DataFrame, equipment: DataFrame, value: str = "hourly_pow",
                      group: str = "site") -> DataFrame:
    """Per site and hour, the sum of the non-null meter means (0 when all are null)."""
    return (registered(hourly, equipment, group=group)
            .groupBy(group, "dt")
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value)))


def two_level_rollup(valid: DataFrame, equipment: DataFrame,
                     spec: Mapping[str, tuple[str, str]],
                     keys: Sequence[str] = ("module",), group: str = "site") -> DataFrame:
    """Hourly meter means, then one site row per hour combined by ``spec``.

    ``spec`` maps an output column to ``(input column, 'sum' | 'mean')``: the
    first level always averages the input per meter and hour; the second
    sums (0 when all null) or averages (unweighted, nulls ignored).
    """
    inner = hourly_channels(valid, {out: src for out, (src, _) in spec.items()}, keys)
    outer = []
    for out, (_, how) in spec.items():
        if how == "sum":
            outer.append(F.coalesce(F.sum(out), F.lit(0.0)).alias(out))
        elif how == "mean":
            outer.append(F.avg(out).alias(out))
        else:
            raise ValueError(f"unknown combination {how!r} for {out}")
    return registered(inner, equipment, group=group).groupBy(group, "dt").agg(*outer)


# Site series of power plus the channels that track it.
MULTICHANNEL_SPEC = {
    "hourly_pow": ("activePower", "sum"),
    "currentR": ("currentR", "mean"),
    "currentS": ("currentS", "mean"),
    "currentT": ("currentT", "mean"),
    "reactivePowerLagging": ("reactivePowerLagging", "mean"),
}
