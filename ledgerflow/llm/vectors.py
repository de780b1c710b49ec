"""Near-duplicate vectors: an index of pivot permutations, verified by exact cosine.

A vector is described by its nearest reference points (pivots), in order. Close vectors see the
same pivots nearest, so each vector enters the inverted lists of its ``NEAREST`` pivots, and two
vectors of a list are a candidate pair if they share at least ``SHARED`` pivots. Pairs are counted
in the list of the lowest-numbered pivot that they share, which is the same from either side.

Equal vectors collapse first. A list is cut into blocks of at most about ``BLOCK`` vectors, and each
pair of blocks is one group of bounded size, compared by matrix products; a list of any length
thus spreads over the cluster, and no pair is written out: each group returns a count and one
neighbour per vector, which keep the links' number and connectedness.

The pivots are a sample of at most ``PIVOTS`` vectors, without those close to an earlier one: in a
dense cluster they would put their own noise before the cluster's place. Every vector is indexed.

Odd rows: vectors without a label, or that are null, empty, zero, or hold a null or a non-finite
number link with nothing, and so do vectors of different length with each other. Repeated ids are
treated as one vector each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored
from ledgerflow.operators.graph import connected_components

COSINE = 0.98
PIVOTS, NEAREST, SHARED = 512, 8, 4
#: Pivots with a greater cosine count as close.
APART = 0.7
BLOCK = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spread(pivots: np.ndarray) -> np.ndarray:
    close = np.tril(pivots @ pivots.T > APART, -1)
    kept: list[int] = []
    for i in range(len(pivots)):
        if not close[i, kept].any():
            kept.append(i)
    return pivots[kept]


def _permutations(vectors: DataFrame) -> DataFrame:
    """Adds ``near``, the numbers of the nearest pivots in order."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(PIVOTS).collect()
    by_size: dict[int, list] = {}
    for row in rows:
        by_size.setdefault(len(row["embedding"]), []).append(row["embedding"])
    pivots = {size: _spread(_unit(np.array(group, np.float64))) for size, group in by_size.items()}

    @F.pandas_udf("array<int>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = pd.Series([[0]] * len(batch), index=batch.index, dtype=object)
            for size, group in batch.groupby(batch.map(len)):
                if size in pivots:
                    order = np.argsort(-_unit(np.stack(group).astype(np.float64)) @ pivots[size].T, axis=1, kind="stable")
                    found[group.index] = list(order[:, :NEAREST].astype(np.int32))
            yield found

    return vectors.withColumn("near", nearest("embedding"))


def _smallest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the links (a, b) reach."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(cosine: float):
    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = key[2], key[3], key[4]
        rows = rows.sort_values("vec_id", ignore_index=True)
        vectors, near = _unit(np.stack(rows["embedding"]).astype(np.float64)), np.stack(rows["near"])
        left, right = (np.flatnonzero(rows["block"] == x) for x in (low, high))
        i, j = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
        i, j = left[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        links, weight, ids = np.zeros(len(rows), np.int64), rows["copies"].to_numpy(), rows["vec_id"].to_numpy()
        kept = []
        for at in range(0, len(i), 1 << 17):
            a, b = i[at : at + (1 << 17)], j[at : at + (1 << 17)]
            same = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
            lowest = np.where(same, near[a], np.iinfo(near.dtype).max).min(axis=1)
            ok = (same.sum(axis=1) >= min(SHARED, near.shape[1])) & (lowest == pivot)
            a, b = a[ok], b[ok]
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            kept.append((a, b))
        a, b = (np.concatenate([pair[side] for pair in kept]) if kept else np.empty(0, int) for side in (0, 1))
        reached = _smallest(a, b, len(rows))
        some = links > 0
        return pd.DataFrame({"vec_id": ids[some], "links": links[some], "to": ids[reached[some]]})

    return compared


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (the smallest id that links reach), kept."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    good = F.col("label").isNotNull() & (F.size("embedding") > 0)
    good &= F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(number, lambda x: x != 0)
    usable = vectors.where(good).select("vec_id", "label", "embedding")
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies"))
    distinct = stored(_permutations(stored(distinct, "distinct-vectors")), "permutations")

    dims = F.size("embedding").alias("dims")
    posted = distinct.select("label", dims, "vec_id", "copies", "embedding", "near", F.explode("near").alias("pivot"))
    lists = ["label", "dims", "pivot"]
    sizes = distinct.select("label", dims, F.explode("near").alias("pivot")).groupBy(*lists).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    )
    posted = posted.join(sizes, lists).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    posted = posted.withColumn("_other", other).withColumns(
        {"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}
    )
    found = posted.groupBy(*lists, "low", "high").applyInPandas(_compare(cosine), "vec_id long, links long, to long")
    found = stored(found, "vector-links")
    components = connected_components(found.select("vec_id", "to").distinct(), "vec_id", "to").toDF("vec_id", "component")
    summed = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = distinct.join(summed, "vec_id", "left").join(components, "vec_id", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return vectors.join(named, same, "left").select(
        F.col("vec_id").cast("long"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate vectors with one label."""
    return near_duplicates(read(spark, base, "embeddings"))
