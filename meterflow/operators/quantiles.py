"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which fails when one meter holds a large share of all rows.  Here an
exact linearly interpolated quantile takes three parallel passes:

1. a mergeable ``percentile_approx`` sketch brackets each target rank;
2. exact counts of the values below and inside each bracket;
3. only the distinct values inside the bracket (a few per ten thousand of the group)
   are ranked by their counts, and the two neighbours of position ``q*(n-1)`` are read off.

Each pass is a partial-plus-final aggregate or a window over the narrow
band, so no group is ever collected whole.  When the sketch's bracket misses
a target rank (possible only for groups smaller than the sketch accuracy),
that group falls back to a bracket of its whole range, which is small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100_000
SALTS = 32


GLOBAL_KEY = "_g"


def _join_small(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-group statistics to rows.

    For the single global group the statistics are one row on a constant key
    and are broadcast, so the rows are never shuffled onto one partition.
    Per-key statistics have one row per group; Spark broadcasts them while they are small.
    Beyond that each group's rows are spread over ``SALTS`` tasks, each with a copy of the
    group's statistics, so the busiest meter does not land in one task.
    """
    if list(keys) == [GLOBAL_KEY]:
        return big.join(F.broadcast(small), list(keys), "inner")
    return join_spread(big, small, keys)


def join_spread(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join one row per group to all rows of the group, each group dealt over ``SALTS`` tasks."""
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)).cast("int"))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float], accuracy: int = SKETCH_ACCURACY,
                    extra: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per key group with ``n`` and one column per entry of ``probs``.

    ``extra`` adds aggregates of the non-null values computed in the first
    pass, ``{output: function of the value column}``, so a summary needs no
    pass of its own.

    Quantiles interpolate linearly between the sorted values at positions
    ``floor(q*(n-1))`` and ``ceil(q*(n-1))`` (the common "linear" rule).
    Null values are ignored; groups without values are absent.
    """
    keys = list(keys)
    global_group = not keys
    if global_group:
        df = df.withColumn(GLOBAL_KEY, F.lit(0))
        keys = [GLOBAL_KEY]
    names = list(probs)
    v = F.col(value)
    base = df.where(v.isNotNull()).select(*keys, v.alias("_v"))
    delta = 3.0 / accuracy
    edges = []
    for q in probs.values():
        edges += [max(q - delta, 0.0), min(q + delta, 1.0)]
    extra = dict(extra or {})
    stats = base.groupBy(*keys).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", edges, accuracy).alias("_br"),
        *[fn(F.col("_v")).alias(f"_x_{name}") for name, fn in extra.items()])
    for i, name in enumerate(names):
        q = probs[name]
        pos = F.lit(q) * (F.col("_n") - 1)
        stats = (stats.withColumn(f"_lo_{i}", F.col("_br")[2 * i])
                 .withColumn(f"_hi_{i}", F.col("_br")[2 * i + 1])
                 .withColumn(f"_i0_{i}", F.floor(pos).cast("long"))
                 .withColumn(f"_i1_{i}", F.ceil(pos).cast("long"))
                 .withColumn(f"_f_{i}", pos - F.floor(pos)))
    stats = stats.drop("_br")

    # Pass 2: exact counts below and inside each bracket.
    joined = _join_small(base, stats, keys)
    counts = joined.groupBy(*keys).agg(*[
        agg for i in range(len(names)) for agg in (
            F.count_if(F.col("_v") < F.col(f"_lo_{i}")).alias(f"_below_{i}"),
            F.count_if(F.col("_v") <= F.col(f"_hi_{i}")).alias(f"_upto_{i}"))])
    plan = stats.join(counts, keys, "inner")
    for i in range(len(names)):
        ok = (F.col(f"_below_{i}") <= F.col(f"_i0_{i}")) & (F.col(f"_upto_{i}") > F.col(f"_i1_{i}"))
        plan = (plan.withColumn(f"_lo_{i}", F.when(ok, F.col(f"_lo_{i}")).otherwise(F.col("_min")))
                .withColumn(f"_hi_{i}", F.when(ok, F.col(f"_hi_{i}")).otherwise(F.col("_max")))
                .withColumn(f"_below_{i}", F.when(ok, F.col(f"_below_{i}")).otherwise(F.lit(0))))

    # Pass 3: rank only the values inside a bracket.
    band = _join_small(base, plan, keys)
    member = F.array(*[
        F.when((F.col("_v") >= F.col(f"_lo_{i}")) & (F.col("_v") <= F.col(f"_hi_{i}")), F.lit(i))
        for i in range(len(names))])
    band = (band.withColumn("_qi", F.explode(F.filter(member, lambda x: x.isNotNull())))
            .select(*keys, "_v", "_qi", *[F.col(f"_below_{i}") for i in range(len(names))],
                    *[F.col(f"_i0_{i}") for i in range(len(names))],
                    *[F.col(f"_i1_{i}") for i in range(len(names))]))
    below = F.element_at(F.array(*[F.col(f"_below_{i}") for i in range(len(names))]), F.col("_qi") + 1)
    i0 = F.element_at(F.array(*[F.col(f"_i0_{i}") for i in range(len(names))]), F.col("_qi") + 1)
    i1 = F.element_at(F.array(*[F.col(f"_i1_{i}") for i in range(len(names))]), F.col("_qi") + 1)
    # Equal values are counted first: a value that fills half of the group is one row here.
    tied = (band.select(*keys, "_qi", "_v", below.alias("_below"), i0.alias("_i0"), i1.alias("_i1"))
            .groupBy(*keys, "_qi", "_v", "_below", "_i0", "_i1").agg(F.count(F.lit(1)).alias("_ties")))
    w = Window.partitionBy(*keys, "_qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = tied.withColumn("_end", F.col("_below") + F.sum("_ties").over(w))
    at = lambda i: (F.col(i) < F.col("_end")) & (F.col(i) >= F.col("_end") - F.col("_ties"))
    picked = ranked.groupBy(*keys, "_qi").agg(F.max(F.when(at("_i0"), F.col("_v"))).alias("_a"),
                                              F.max(F.when(at("_i1"), F.col("_v"))).alias("_b"))
    wide = picked.groupBy(*keys).pivot("_qi", list(range(len(names)))).agg(
        F.first("_a").alias("a"), F.first("_b").alias("b"))
    result = plan.select(*keys, "_n", *[F.col(f"_f_{i}") for i in range(len(names))],
                         *[F.col(f"_x_{name}") for name in extra])
    result = result.join(wide, keys, "left")
    outs = []
    for i, name in enumerate(names):
        a, b = F.col(f"{i}_a"), F.col(f"{i}_b")
        outs.append((a + F.col(f"_f_{i}") * (b - a)).alias(name))
    out_keys = [] if global_group else keys
    return result.select(*out_keys, F.col("_n").alias("n"), *outs,
                         *[F.col(f"_x_{name}").alias(name) for name in extra])


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Mapping[str, float], rank_error: float) -> DataFrame:
    """Per key, values whose rank is within ``rank_error * n`` of each target.

    A single mergeable sketch per group: its accuracy is set from the
    allowed relative rank error with a factor-ten margin.
    """
    accuracy = int(10 / rank_error)
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(probs.values()), accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
