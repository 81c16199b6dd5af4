"""SQL building blocks over the tables ``readings``, ``equipment`` and ``horizon``.

They restate the library's definitions in portable SQL (DuckDB dialect):
valid readings, meter hourly means and site hourly totals.
"""

# Conformed readings: NaN in double columns as NULL, dt parsed strictly.
READINGS_CTE = """
r AS (
  SELECT module, localtime,
    CASE WHEN isnan(activePower) THEN NULL ELSE activePower END AS activePower,
    operation,
    CASE WHEN isnan(voltageR) THEN NULL ELSE voltageR END AS voltageR,
    CASE WHEN isnan(voltageS) THEN NULL ELSE voltageS END AS voltageS,
    CASE WHEN isnan(voltageT) THEN NULL ELSE voltageT END AS voltageT,
    CASE WHEN isnan(currentR) THEN NULL ELSE currentR END AS currentR,
    CASE WHEN isnan(currentS) THEN NULL ELSE currentS END AS currentS,
    CASE WHEN isnan(currentT) THEN NULL ELSE currentT END AS currentT,
    CASE WHEN isnan(powerFactorR) THEN NULL ELSE powerFactorR END AS powerFactorR,
    CASE WHEN isnan(powerFactorS) THEN NULL ELSE powerFactorS END AS powerFactorS,
    CASE WHEN isnan(powerFactorT) THEN NULL ELSE powerFactorT END AS powerFactorT,
    CASE WHEN isnan(reactivePowerLagging) THEN NULL ELSE reactivePowerLagging END AS reactivePowerLagging,
    CASE WHEN isnan(accumActiveEnergy) THEN NULL ELSE accumActiveEnergy END AS accumActiveEnergy,
    received_at,
    CASE WHEN regexp_full_match(localtime, '[0-9]{14}')
         THEN try_strptime(localtime, '%Y%m%d%H%M%S') END AS dt
  FROM readings
),
valid AS (SELECT * FROM r WHERE module IS NOT NULL AND dt IS NOT NULL)"""

MODULE_HOURLY_CTE = READINGS_CTE + """,
mh AS (
  SELECT module, date_trunc('hour', dt) AS dt, avg(activePower) AS hourly_pow
  FROM valid GROUP BY 1, 2
)"""

SITE_HOURLY_CTE = MODULE_HOURLY_CTE + """,
sh AS (
  SELECT e.site, mh.dt, coalesce(sum(mh.hourly_pow), 0.0) AS hourly_pow
  FROM mh JOIN equipment e ON mh.module = e.module
  GROUP BY 1, 2
)"""

MODULE_ZSCORE_CTE = MODULE_HOURLY_CTE + """,
mz0 AS (
  SELECT module, dt, hourly_pow,
    avg(hourly_pow) OVER w AS rolling_mean,
    stddev_samp(hourly_pow) OVER w AS rolling_std
  FROM mh
  WINDOW w AS (PARTITION BY module ORDER BY dt ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
mz AS (
  SELECT *, CASE WHEN rolling_std IS NULL OR rolling_std = 0 THEN NULL
                 ELSE (hourly_pow - rolling_mean) / rolling_std END AS z_score
  FROM mz0
),
mzf AS (SELECT *, coalesce(abs(z_score) > 2.5, false) AS zscore_anomaly FROM mz)"""

SITE_FEATURES_CTE = SITE_HOURLY_CTE + """,
sf0 AS (
  SELECT site, dt, hourly_pow,
    CAST(hour(dt) AS INTEGER) AS hour,
    sin(2 * pi() * hour(dt) / 24) AS hour_sin,
    cos(2 * pi() * hour(dt) / 24) AS hour_cos,
    lag(hourly_pow, 1) OVER o AS lag_1,
    lag(hourly_pow, 24) OVER o AS lag_24,
    lag(hourly_pow, 168) OVER o AS lag_168,
    CASE WHEN count(hourly_pow) OVER p24 = 24 THEN avg(hourly_pow) OVER p24 END AS rolling_mean_24,
    CASE WHEN count(hourly_pow) OVER p24 = 24 THEN stddev_samp(hourly_pow) OVER p24 END AS rolling_std_24,
    CASE WHEN count(hourly_pow) OVER p168 = 168 THEN avg(hourly_pow) OVER p168 END AS rolling_mean_168
  FROM sh
  WINDOW o AS (PARTITION BY site ORDER BY dt),
         p24 AS (PARTITION BY site ORDER BY dt ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
         p168 AS (PARTITION BY site ORDER BY dt ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
),
ft AS (
  SELECT * FROM sf0
  WHERE lag_1 IS NOT NULL AND lag_24 IS NOT NULL AND lag_168 IS NOT NULL
    AND rolling_mean_24 IS NOT NULL AND rolling_std_24 IS NOT NULL
    AND rolling_mean_168 IS NOT NULL AND hourly_pow IS NOT NULL
)"""

SITE_ZSCORE_CTE = SITE_FEATURES_CTE + """,
sz0 AS (
  SELECT site, dt, hourly_pow,
    avg(hourly_pow) OVER w AS rolling_mean,
    stddev_samp(hourly_pow) OVER w AS rolling_std
  FROM ft
  WINDOW w AS (PARTITION BY site ORDER BY dt ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
sz AS (
  SELECT *, CASE WHEN rolling_std IS NULL OR rolling_std = 0 THEN NULL
                 ELSE (hourly_pow - rolling_mean) / rolling_std END AS z_score
  FROM sz0
),
szf AS (SELECT *, coalesce(abs(z_score) > 2.5, false) AS zscore_anomaly FROM sz)"""


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()
