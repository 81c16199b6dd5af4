"""Autocorrelation and partial autocorrelation of hourly series.

Each series is one group of a grouped pandas map: a key's hourly series
holds at most one row per hour of history, so the group is bounded by the
time span while the keys spread over tasks.  Inside, the autocorrelations
for every lag are one vectorised pass over the centred values, and the
partial autocorrelations follow by the Durbin-Levinson recursion.  (In SQL
terms each lag is a ``lag`` window and a grouped sum; with 200 lags that
plan exceeds the code-generation field limit and runs interpreted.)
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterflow.session import ship_package, spread_by_key

Z95 = 1.96


def acf_values(x: np.ndarray, max_lag: int) -> np.ndarray:
    """r_k = sum_{t>k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2 for k = 0..min(max_lag, n-1)."""
    d = x - x.mean()
    den = float(np.dot(d, d))
    lags = min(max_lag, len(x) - 1)
    if x.min() == x.max():  # the mean of equal values may be rounded, and den not be 0
        return np.full(lags + 1, np.nan)
    return np.array([np.dot(d[k:], d[:len(d) - k]) / den for k in range(lags + 1)])


def bartlett_band(r: np.ndarray, n: int) -> np.ndarray:
    """0 at lag 0, 1.96/sqrt(n) at lag 1, 1.96*sqrt((1 + 2*sum_{j<k} r_j^2)/n) from lag 2."""
    sq = np.concatenate([[0.0, 0.0], np.cumsum(r[1:-1] ** 2)]) if len(r) > 1 else np.array([0.0])
    band = Z95 * np.sqrt((1 + 2 * sq[:len(r)]) / n)
    band[0] = 0.0
    return band


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations phi_kk for k = 0..len(r)-1 from autocorrelations r."""
    m = len(r) - 1
    out = np.full(m + 1, np.nan)
    out[0] = 1.0
    if m == 0:
        return out
    phi = np.zeros(m + 1)
    phi[1] = r[1]
    out[1] = r[1]
    v = 1.0 - r[1] ** 2
    for k in range(2, m + 1):
        if v == 0:
            break
        a = (r[k] - np.dot(phi[1:k], r[k - 1:0:-1])) / v
        new = phi.copy()
        new[k] = a
        new[1:k] = phi[1:k] - a * phi[k - 1:0:-1]
        phi = new
        out[k] = a
        v *= 1.0 - a * a
    return out


def _per_series(series: DataFrame, keys: Sequence[str], value: str, out_cols: list[T.StructField],
                fn) -> DataFrame:
    keys = list(keys)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, T.StructField("lag", T.IntegerType()), *out_cols])

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("dt")[value].to_numpy(dtype=float)
        cols = fn(x)
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * len(cols["lag"]) for k in keys})
        for name, vals in cols.items():
            out[name] = vals
        return out

    ship_package(series.sparkSession)
    return spread_by_key(series.select(*keys, "dt", value), keys).groupBy(*keys).applyInPandas(per_key, schema)


def acf(series: DataFrame, keys: Sequence[str], value: str = "hourly_pow",
        max_lag: int = 200) -> DataFrame:
    """Autocorrelation for lags 0..min(max_lag, n-1) with the Bartlett 95% band.

    Rows are taken in time order with gaps ignored; the overall mean and the
    lag-0 sum of squares are the common centre and denominator; a constant
    series gives null.
    """
    def fn(x):
        r = acf_values(x, max_lag)
        return {"lag": np.arange(len(r), dtype="int32"), "acf": r, "band": bartlett_band(r, len(x))}

    return _per_series(series, keys, value, [T.StructField("acf", T.DoubleType()),
                                              T.StructField("band", T.DoubleType())], fn)


def pacf(series: DataFrame, keys: Sequence[str], value: str = "hourly_pow",
         max_lag: int = 50) -> DataFrame:
    """Yule-Walker partial autocorrelation (Durbin-Levinson), lags 0..min(max_lag, n//2 - 1).

    Band is ``1.96/sqrt(n)``; every value is null for a constant series.
    """
    def fn(x):
        n = len(x)
        lags = min(max_lag, n // 2 - 1)
        if lags < 0:
            return {"lag": np.array([], dtype="int32"), "pacf": np.array([]), "band": np.array([])}
        r = acf_values(x, lags)
        vals = np.full(len(r), np.nan) if np.isnan(r).any() else durbin_levinson(r)
        return {"lag": np.arange(len(r), dtype="int32"), "pacf": vals,
                "band": np.full(len(r), Z95 / math.sqrt(n))}

    return _per_series(series, keys, value, [T.StructField("pacf", T.DoubleType()),
                                              T.StructField("band", T.DoubleType())], fn)
