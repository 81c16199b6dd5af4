"""Dates on which a meter's daily power moved to a lasting new level.

A meter's daily levels are cut into stretches so that the squared distances to each stretch's mean,
plus a price per cut, are least.  The best cuts up to each day follow from those up to earlier days,
so the exact answer takes the square of a meter's days, not of its readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package, spread_by_key

#: Fewest days of a stretch, and the part of the mean level whose square, times the days, a cut costs.
SHORTEST, SHARE = 3, 1 / 20


def best_cuts(levels: np.ndarray, shortest: int = SHORTEST, share: float = SHARE) -> tuple[int, ...]:
    """Positions at which new stretches begin; of equally good cuts the fewest, then the earliest."""
    n = len(levels)
    if n < 2 * shortest:
        return ()
    x = levels - levels[0]  # keeps a constant meter at exactly zero
    price = n * (levels.mean() * share) ** 2
    near = 1e-12 * (float(x @ x) + price)  # sums that differ by less are equal but for rounding
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -price
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + np.maximum(spread, 0) + price
        ties = np.flatnonzero(total <= total.min() + near)
        ways = [cuts[b] + ((int(b),) if b else ()) for b in ties]
        pick = min(range(len(ways)), key=lambda k: (len(ways[k]), ways[k]))
        cost[end], cuts[end] = total[ties[pick]], ways[pick]
    return cuts[n]


def level_shifts(hourly: DataFrame) -> DataFrame:
    """One row per lasting shift of a meter: its date and the mean levels before and after."""
    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        levels = days["level"].to_numpy()
        cuts = best_cuts(levels)
        means = [part.mean() for part in np.split(levels, cuts)]
        return pd.DataFrame({"module": days["module"].iloc[0], "shifted_on": days["date"].to_numpy()[list(cuts)],
                             "before_kw": means[:-1], "after_kw": means[1:]})

    ship_package(hourly.sparkSession)
    days = (hourly.where("hourly_pow IS NOT NULL").groupBy("module", F.to_date("dt").alias("date"))
            .agg(F.median("hourly_pow").alias("level")))
    found = spread_by_key(days, ["module"]).groupBy("module").applyInPandas(
        shifts, "module string, shifted_on date, before_kw double, after_kw double")
    change = F.try_divide(100 * (F.col("after_kw") - F.col("before_kw")), F.col("before_kw"))
    return found.withColumn("change_pct", change)
