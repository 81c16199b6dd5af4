"""Energy and demand jobs: drift of a meter's draw, monthly peaks, counters against hourly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import demand, shifts, silent
from meterflow.operators.rollup import registered
from meterflow.plans.series import module_hourly
from meterflow.plans.sqlparts import MODULE_HOURLY_CTE, READINGS_CTE, with_ctes
from meterflow.sources.readings import valid_readings
from meterflow.sources.tables import Tables


def meter_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each meter's idle draw and running power, to catch degrading equipment."""
    return demand.baseline_drift(valid_readings(Tables(spark, data_dir).readings))


METER_BASELINE_DRIFT_SQL = with_ctes(READINGS_CTE, """
, h AS (SELECT module, date_trunc('hour', dt) AS hour, avg(activePower) FILTER (WHERE operation = 0) AS idle,
          avg(activePower) FILTER (WHERE operation = 1) AS running
        FROM valid WHERE activePower IS NOT NULL AND operation IN (0, 1) GROUP BY 1, 2),
m AS (SELECT module, CAST(date_trunc('month', hour) AS DATE) AS month, count(idle) AS idle_hours, avg(idle) AS idle_kw,
        count(running) AS running_hours, avg(running) AS running_kw FROM h GROUP BY 1, 2)
SELECT *, idle_kw - last_value(idle_kw IGNORE NULLS) OVER w AS idle_change_kw,
  running_kw - last_value(running_kw IGNORE NULLS) OVER w AS running_change_kw
FROM m WINDOW w AS (PARTITION BY module ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's highest 15-minute demand of the month and the meters that made it."""
    t = Tables(spark, data_dir)
    return demand.peak_demand(valid_readings(t.readings), t.equipment)


PEAK_DEMAND_SQL = with_ctes(READINGS_CTE, """
, d AS (SELECT e.site, v.module, time_bucket(INTERVAL 15 MINUTE, v.dt) AS peak_at, avg(activePower) AS module_kw
        FROM valid v JOIN equipment e ON e.module = v.module WHERE activePower IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT site, peak_at, CAST(date_trunc('month', peak_at) AS DATE) AS month, sum(module_kw) AS site_kw
      FROM d GROUP BY 1, 2, 3),
p AS (SELECT *, row_number() OVER (PARTITION BY site, month ORDER BY site_kw DESC, peak_at) AS nth FROM s)
SELECT p.site, p.month, d.module, p.peak_at, p.site_kw, d.module_kw,
  CASE WHEN p.site_kw <> 0 THEN d.module_kw / p.site_kw END AS share
FROM p JOIN d ON d.site = p.site AND d.peak_at = p.peak_at WHERE nth = 1""")


def energy_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy from hourly means against each meter's own counter, to find missed energy."""
    t = Tables(spark, data_dir)
    return demand.counter_energy(valid_readings(t.readings), t.equipment)


ENERGY_COUNTER_CHECK_SQL = with_ctes(MODULE_HOURLY_CTE, """
, o AS (SELECT module, dt, accumActiveEnergy AS c, lag(accumActiveEnergy) OVER (PARTITION BY module ORDER BY dt,
          accumActiveEnergy) AS b FROM valid WHERE accumActiveEnergy IS NOT NULL),
k AS (SELECT module, date_trunc('month', dt) AS month, count(*) FILTER (WHERE c < b) AS falls,
        sum(CASE WHEN b IS NULL THEN 0 WHEN c >= b THEN c - b ELSE greatest(c, 0) END) AS added FROM o GROUP BY 1, 2),
h AS (SELECT module, date_trunc('month', dt) AS month, coalesce(sum(hourly_pow), 0) AS kwh FROM mh GROUP BY 1, 2)
SELECT e.site, h.module, CAST(h.month AS DATE) AS month, coalesce(added, 0) AS counter_kwh, kwh AS hourly_kwh,
  coalesce(added, 0) - kwh AS gap_kwh, coalesce(falls, 0) AS n_resets
FROM h JOIN equipment e ON e.module = h.module LEFT JOIN k ON k.module = h.module AND k.month = h.month""")


def repaired_site_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly site totals in which a silent meter counts with its usual power at that hour of the day."""
    t = Tables(spark, data_dir)
    return silent.repaired_total(registered(module_hourly(t), t.equipment))


REPAIRED_SITE_TOTAL_SQL = with_ctes(MODULE_HOURLY_CTE, """
, m AS (SELECT e.site, mh.* FROM mh JOIN equipment e ON e.module = mh.module WHERE hourly_pow IS NOT NULL),
h AS (SELECT site, module, unnest(generate_series(min(dt), max(dt), INTERVAL 1 HOUR)) AS dt FROM m GROUP BY 1, 2),
g AS (SELECT h.* FROM h LEFT JOIN m ON m.module = h.module AND m.dt = h.dt WHERE m.dt IS NULL),
k AS (SELECT unnest(range(-7, 8)) AS days),
e AS (SELECT g.site, g.module, g.dt, avg(m.hourly_pow) AS estimate
      FROM g JOIN k ON days <> 0 JOIN m ON m.module = g.module AND m.dt = g.dt + to_hours(24 * days) GROUP BY 1, 2, 3),
a AS (SELECT site, dt, hourly_pow, NULL AS estimate FROM m UNION ALL SELECT site, dt, NULL, estimate FROM e)
SELECT site, dt, coalesce(sum(hourly_pow), 0) + coalesce(sum(estimate), 0) AS hourly_pow,
  coalesce(sum(hourly_pow), 0) AS measured_pow, coalesce(sum(estimate), 0) AS estimated_pow,
  count(hourly_pow) AS n_measured, count(estimate) AS n_estimated
FROM a GROUP BY 1, 2""")


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a registered meter's power moved to a lasting new level."""
    t = Tables(spark, data_dir)
    return shifts.level_shifts(registered(module_hourly(t), t.equipment))
