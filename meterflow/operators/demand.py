"""Energy, demand and drift of meters, from valid readings.

Readings are reduced per meter and hour (or quarter hour) first.  Steps that follow a meter
through time then see one row per hour, however often the meter reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import hour_start


def month_of(time: str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(time), "month")


def baseline_drift(valid: DataFrame) -> DataFrame:
    """Monthly idle draw and running power of each meter, and their change since the latest earlier value."""
    hours = (valid.where(F.col("activePower").isNotNull() & F.col("operation").isin(0, 1))
             .groupBy("module", hour_start("dt").alias("hour"))
             .agg(F.avg(F.when(F.col("operation") == 0, F.col("activePower"))).alias("idle"),
                  F.avg(F.when(F.col("operation") == 1, F.col("activePower"))).alias("running")))
    months = hours.groupBy("module", month_of("hour").alias("month")).agg(
        F.count("idle").alias("idle_hours"), F.avg("idle").alias("idle_kw"),
        F.count("running").alias("running_hours"), F.avg("running").alias("running_kw"))
    earlier = Window.partitionBy("module").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    change = lambda c: (F.col(c) - F.last(c, ignorenulls=True).over(earlier))
    return months.select("*", change("idle_kw").alias("idle_change_kw"), change("running_kw").alias("running_change_kw"))


def peak_demand(valid: DataFrame, equipment: DataFrame) -> DataFrame:
    """The quarter hour of greatest demand per site and month, with each meter's part in it.

    A meter's demand is the mean of its power in the quarter hour, a site's the sum over its
    registered meters.  Equal peaks go to the earliest.
    """
    quarter = F.window("dt", "15 minutes").start
    meters = (valid.where(F.col("activePower").isNotNull()).groupBy("module", quarter.alias("peak_at"))
              .agg(F.avg("activePower").alias("module_kw")).join(equipment.select("module", "site"), "module"))
    sites = meters.groupBy("site", "peak_at").agg(F.sum("module_kw").alias("site_kw"))
    age = F.timestamp_diff("SECOND", F.col("peak_at"), F.lit("1970-01-01").cast("timestamp_ntz"))
    peaks = (sites.groupBy("site", month_of("peak_at").alias("month"))
             .agg(F.max(F.struct("site_kw", age.alias("age"), "peak_at")).alias("top"))
             .select("site", "month", "top.peak_at", "top.site_kw"))
    return peaks.join(meters, ["site", "peak_at"]).select(
        "site", "month", "module", "peak_at", "site_kw", "module_kw",
        F.try_divide("module_kw", "site_kw").alias("share"))


def _rise(before: Column, after: Column) -> Column:
    """What a counter added between two readings; after a fall it started again from 0."""
    return F.when(after >= before, after - before).when(after < before, F.greatest(after, F.lit(0.0)))


def counter_energy(valid: DataFrame, equipment: DataFrame) -> DataFrame:
    """Monthly energy by each registered meter's own counter against the sum of its hourly means.

    Counter steps are added up inside each hour of a meter, and the steps between hours from
    one row per hour, so a busy meter's readings are never ordered in one task.
    """
    counter = F.col("accumActiveEnergy")
    hour = Window.partitionBy("module", "hour").orderBy("dt", "accumActiveEnergy")
    before = F.last("accumActiveEnergy", ignorenulls=True).over(hour.rowsBetween(Window.unboundedPreceding, -1))
    stand = F.when(counter.isNotNull(), F.struct("dt", "accumActiveEnergy"))
    hours = (valid.select("module", "dt", "activePower", "accumActiveEnergy", hour_start("dt").alias("hour"))
             .withColumn("before", before).groupBy("module", "hour")
             .agg(F.avg("activePower").alias("mean_kw"), F.sum(_rise(F.col("before"), counter)).alias("inside"),
                  F.count_if(counter < F.col("before")).alias("falls"),
                  F.min(stand)["accumActiveEnergy"].alias("first"), F.max(stand)["accumActiveEnergy"].alias("last")))
    earlier = Window.partitionBy("module").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    steps = hours.withColumn("before", F.last("last", ignorenulls=True).over(earlier))
    zero = F.lit(0.0)
    added = F.coalesce("inside", zero) + F.coalesce(_rise(F.col("before"), F.col("first")), zero)
    months = steps.groupBy("module", month_of("hour").alias("month")).agg(
        F.sum(added).alias("counter_kwh"), F.coalesce(F.sum("mean_kw"), zero).alias("hourly_kwh"),
        F.sum(F.col("falls") + F.coalesce((F.col("first") < F.col("before")).cast("long"), F.lit(0))).alias("n_resets"))
    return months.join(equipment.select("module", "site"), "module").select(
        "site", "module", "month", "counter_kwh", "hourly_kwh",
        (F.col("counter_kwh") - F.col("hourly_kwh")).alias("gap_kwh"), "n_resets")


def latest_versions(clean: DataFrame) -> DataFrame:
    """One row per meter and time: the version that arrived last, with all its columns.

    Equal arrivals go to the greater power, then to the greater of the other columns, null
    lowest.  ``n_versions`` counts the rows, ``n_values`` their distinct powers.
    """
    rest = [c for c in clean.columns if c not in ("module", "dt", "received_at", "activePower", "n_versions", "n_values")]
    kept = F.max(F.struct("received_at", "activePower", *rest)).alias("kept")
    found = clean.groupBy("module", "dt").agg(
        kept, F.count(F.lit(1)).alias("n_versions"), F.count_distinct("activePower").alias("n_values"))
    return found.select("module", "dt", "kept.*", "n_versions", "n_values")
