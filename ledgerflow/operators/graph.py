"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation with pointer jumping: each round a node takes the smallest
label among itself and its neighbours, then follows its label's own label twice, which
halves the remaining distance along chains, so chains of any length converge in about
log2(length) rounds instead of one round per hop. Labels are cut from their lineage with
a reliable checkpoint every round, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _jump(labels: DataFrame) -> DataFrame:
    parent = labels.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
    return labels.join(parent, F.col("label") == F.col("_p"), "left").select(
        "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node on an edge."""
    both = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    ).checkpoint()
    labels = (
        both.groupBy(F.col("u").alias("node"))
        .agg(F.min("v").alias("_m"))
        .select("node", F.least(F.col("_m"), F.col("node")).alias("label"))
        .checkpoint()
    )
    while True:
        neighbour = both.join(labels.select(F.col("node").alias("v"), F.col("label").alias("_vl")), "v").select(
            F.col("u").alias("node"), F.col("_vl").alias("label")
        )
        merged = labels.unionByName(neighbour).groupBy("node").agg(F.min("label").alias("label"))
        merged = _jump(_jump(merged)).checkpoint()
        changed = merged.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label"))
        labels, done = merged, changed.limit(1).count() == 0
        if done:
            break
    return labels.select("node", F.col("label").alias("component"))
