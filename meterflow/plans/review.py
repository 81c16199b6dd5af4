"""Jobs that follow up on flagged hours: which meters caused them, and what late readings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import rollup, zscore
from meterflow.operators.rowforest import unusual_rows
from meterflow.plans.series import module_hourly, site_zscore
from meterflow.plans.sqlparts import MODULE_ZSCORE_CTE, SITE_ZSCORE_CTE, with_ctes
from meterflow.session import work_dir
from meterflow.sources import readings as rd
from meterflow.sources import results
from meterflow.sources.readings import valid_readings
from meterflow.sources.tables import Tables
from meterflow.sources.versions import current_version

FRAME_ROWS = 24
LATE_DAYS = 7


def anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each meter contributed to the surge or drop of each flagged site hour.

    A meter's usual power is its mean over the hours that the z-score compared, 0 where it was
    silent; its share is its deviation from that over the sum of all meters' deviations.
    """
    t = Tables(spark, data_dir)
    frame = Window.partitionBy("site").orderBy("dt").rowsBetween(1 - FRAME_ROWS, 0)
    flagged = (site_zscore(t).withColumn("hours", F.collect_list("dt").over(frame)).where("zscore_anomaly")
               .select("site", F.col("dt").alias("at"), F.size("hours").alias("n"), F.explode("hours").alias("dt")))
    meters = rollup.registered(module_hourly(t), t.equipment)
    power = F.coalesce("hourly_pow", F.lit(0.0))
    found = flagged.join(meters, ["site", "dt"]).groupBy("site", "at", "module").agg(
        F.sum(F.when(F.col("dt") == F.col("at"), power).otherwise(0.0)).alias("hourly_pow"),
        (F.sum(power) / F.first("n")).alias("usual_pow"))
    deviation = F.col("hourly_pow") - F.col("usual_pow")
    hour = Window.partitionBy("site", "at")
    return (found.withColumn("deviation", deviation)
            .withColumn("share", F.try_divide(F.col("deviation"), F.sum("deviation").over(hour)))
            .withColumn("position", F.row_number().over(hour.orderBy(F.desc("share"), "module")))
            .select("site", F.col("at").alias("dt"), "module", "hourly_pow", "usual_pow", "deviation", "share", "position"))


ANOMALY_CAUSES_SQL = with_ctes(SITE_ZSCORE_CTE, """
, z AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY dt) AS rn FROM szf),
fr AS (SELECT a.site, a.dt AS hr, b.dt, count(*) OVER (PARTITION BY a.site, a.dt) AS n
       FROM z a JOIN z b ON b.site = a.site AND b.rn BETWEEN a.rn - 23 AND a.rn WHERE a.zscore_anomaly),
c AS (SELECT fr.site, fr.hr, mh.module, coalesce(sum(hourly_pow) FILTER (WHERE mh.dt = fr.hr), 0) AS hourly_pow,
        coalesce(sum(hourly_pow), 0) / any_value(n) AS usual_pow
      FROM fr JOIN mh ON mh.dt = fr.dt JOIN equipment e ON e.module = mh.module AND e.site = fr.site GROUP BY 1, 2, 3),
d AS (SELECT *, hourly_pow - usual_pow AS deviation FROM c),
s AS (SELECT *, deviation / nullif(sum(deviation) OVER (PARTITION BY site, hr), 0) AS share FROM d)
SELECT site, hr AS dt, module, hourly_pow, usual_pow, deviation, share,
  CAST(row_number() OVER (PARTITION BY site, hr ORDER BY share DESC NULLS LAST, module) AS INTEGER) AS position FROM s""")


def store_anomalies(readings: DataFrame, base: str) -> DataFrame:
    """Write the per-meter z-score table of ``readings`` under ``base`` for later comparison."""
    scored = zscore.rolling_zscore(rollup.hourly_by_series(valid_readings(readings)), ["module"])
    return results.write_table(scored.select(*results.SERIES_ANOMALY_SCHEMA.names), base, cluster_by=["module", "dt"])


def anomaly_changes(spark: SparkSession, data_dir: str, cutoff=None, stored: str | None = None) -> DataFrame:
    """Hours whose flag differs between an earlier run's stored anomaly table and the current one.

    ``stored`` names the earlier table (as ``store_anomalies`` writes it; if there is none, every
    flag is new).  Without it, the run over the readings received before ``cutoff`` (default:
    seven days before the last arrival) is stored first.
    """
    readings = Tables(spark, data_dir).readings
    if stored is None:
        if cutoff is None:
            cutoff = readings.agg(F.max("received_at") - F.expr(f"INTERVAL {LATE_DAYS} DAYS")).first()[0]
        stored = f"{work_dir(spark, 'anomaly-changes')}/earlier"
        store_anomalies(readings.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")), stored)
    if current_version(spark, stored) is None:
        earlier = spark.createDataFrame([], results.SERIES_ANOMALY_SCHEMA)
    else:
        earlier = results.read_current(spark, stored)
    side = lambda df, name: df.select("module", "dt", F.col("hourly_pow").alias(f"pow_{name}"),
                                      F.col("z_score").alias(f"z_{name}"), F.col("zscore_anomaly").alias(name))
    now = zscore.rolling_zscore(rollup.hourly_by_series(valid_readings(readings)), ["module"])
    was, is_now = F.coalesce("before", F.lit(False)), F.coalesce("after", F.lit(False))
    return (side(earlier, "before").join(side(now, "after"), ["module", "dt"], "full").where(was != is_now)
            .select("module", "dt", F.when(is_now, "new").otherwise("cleared").alias("change"),
                    "pow_before", "z_before", "pow_after", "z_after"))


_EARLIER_CTE = MODULE_ZSCORE_CTE.replace(
    "FROM readings", "FROM readings WHERE received_at < (SELECT max(received_at) - INTERVAL 7 DAY FROM readings)")

ANOMALY_CHANGES_SQL = f"""
WITH b AS ({with_ctes(_EARLIER_CTE, "SELECT * FROM mzf")}), a AS ({with_ctes(MODULE_ZSCORE_CTE, "SELECT * FROM mzf")})
SELECT coalesce(a.module, b.module) AS module, coalesce(a.dt, b.dt) AS dt,
  CASE WHEN coalesce(a.zscore_anomaly, false) THEN 'new' ELSE 'cleared' END AS change,
  b.hourly_pow AS pow_before, b.z_score AS z_before, a.hourly_pow AS pow_after, a.z_score AS z_after
FROM a FULL JOIN b ON b.module = a.module AND b.dt = a.dt
WHERE coalesce(a.zscore_anomaly, false) <> coalesce(b.zscore_anomaly, false)"""


def electrical_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single readings whose electrical channels together are unusual for their meter."""
    t = Tables(spark, data_dir)
    rows = (rd.clean_readings(t.raw_readings).join(t.equipment.select("module"), "module", "left_semi")
            .dropna(subset=rd.ELECTRICAL_CHANNELS).select("module", "dt", "received_at", *rd.ELECTRICAL_CHANNELS))
    found = unusual_rows(rows, "module", rd.ELECTRICAL_CHANNELS, ["dt", "received_at"])
    return found.select("module", "dt", "received_at", "activePower", "anomaly_score", "channel", "deviation")
