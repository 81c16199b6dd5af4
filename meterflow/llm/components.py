"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each linked node.

    ``links`` has the columns ``a`` and ``b``.  Two steps alternate until nothing
    changes: every node passes its smallest neighbour to its larger neighbours, then to
    its smaller ones.  Each link only ever moves towards the smallest node, so the
    number of links never grows, and long chains fold in a logarithmic number of
    turns.  A component's smallest node itself is not listed.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = (larger.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                                F.col("m").alias("v"))
                 .distinct().checkpoint())
