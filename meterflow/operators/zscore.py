"""Rolling z-score detector.

The frame holds the current row and up to ``window - 1`` rows before it in
time order, so ``|z| <= (k-1)/sqrt(k)`` for a frame of ``k`` values and early
rows can never pass the threshold.  A constant frame gives a null score and
no flag instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import safe_divide


def rolling_zscore(series: DataFrame, keys: Sequence[str], value: str = "hourly_pow",
                   time_col: str = "dt", window: int = 24, threshold: float = 2.5) -> DataFrame:
    """Add ``rolling_mean``, ``rolling_std``, ``z_score`` and ``zscore_anomaly``.

    One shuffle on ``keys``; each key's hourly series is bounded by its time
    span, so a window partition never grows with the number of meters.
    """
    frame = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(-(window - 1), 0)
    v = F.col(value)
    mean = F.avg(v).over(frame)
    std = F.stddev_samp(v).over(frame)
    return (series
            .withColumn("rolling_mean", mean)
            .withColumn("rolling_std", std)
            .withColumn("z_score", safe_divide(v - F.col("rolling_mean"), F.col("rolling_std")))
            .withColumn("zscore_anomaly",
                        F.coalesce(F.abs(F.col("z_score")) > F.lit(threshold), F.lit(False))))
