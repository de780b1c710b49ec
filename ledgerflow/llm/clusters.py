"""Vectors in clusters around centroids, computed exactly: k-means in whole numbers.

Every component is scaled to a whole number, so distances, sums and centroids are exact, and the
result depends neither on the order of rows nor on how they are dealt to tasks.

A vector is compared with few centroids in full. All are rotated to the principal axes of the whole
table; a vector is stored with its leading coordinates and the norm of the rest. The squared distance
of the leading coordinates plus the squared difference of those norms is never more than the squared
distance, so a centroid for which it exceeds the best distance so far is ruled out. The others are
measured in whole numbers, which alone decide.

What reaches Spark's driver are sums by centroid and by axis, whose number is fixed.

Odd rows: vectors that are null, of another width, or that hold a component that is null, not finite or
of a size of ``LARGEST`` or more once scaled belong to no cluster and are left out. Equal distances go to the
lower centroid. Rows that repeat an id are kept, a null id too, but such a row starts no cluster. With fewer vectors than
centroids there are as many centroids as vectors. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored

WIDTH, SCALE, CLUSTERS, ROUNDS, LEADING = 64, 64, 16, 3, 12
#: Below this size of a component every squared distance fits a 64-bit number.
LARGEST = 1 << 26
#: Share of the squared norms by which rounding can make a bound too high, at most.
ROUNDING = 1e-9


def scaled(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and ``point``, the components as whole numbers, of each vector that has them all."""
    number = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    fits = F.forall("number", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long"), number.alias("number"))
    rows = rows.where((F.size("number") == width) & fits)
    return rows.select("vec_id", F.transform("number", lambda x: F.floor(x).cast("int")).alias("point"))


def _matrix(batch: pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    column = batch[name]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0).astype(dtype)


class Axes:
    """The mean and the leading principal axes of a table of vectors."""

    def __init__(self, points: DataFrame, width: int, leading: int):
        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width + 1, width + 1))
            for batch in batches:
                rows = np.pad(_matrix(batch, "point", float), ((0, 0), (0, 1)), constant_values=1)
                total += rows.T @ rows
            yield pa.RecordBatch.from_pydict({"axis": range(width + 1), "products": list(total)})

        sums = [F.sum(F.col("products")[i]) for i in range(width + 1)]
        partial = points.select("point").mapInArrow(products, "axis long, products array<double>")
        rows = partial.groupBy("axis").agg(F.array(*sums).alias("products")).collect()
        total = np.zeros((width + 1, width + 1))
        for row in rows:
            total[row.axis] = row.products
        count = max(total[-1, -1], 1)
        self.mean = total[-1, :-1] / count
        self.leading = np.linalg.eigh(total[:-1, :-1] / count - np.outer(self.mean, self.mean))[1][:, -leading:]

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates of points, and the norm of what is left."""
        moved = points - self.mean
        leading = moved @ self.leading
        return leading, np.sqrt(np.maximum((moved**2).sum(1) - (leading**2).sum(1), 0))


def rotated(points: DataFrame, axes: Axes) -> DataFrame:
    """The points with their ``leading`` coordinates and the norm of the ``rest``."""

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = axes(_matrix(batch, "point", float))
            columns = [batch["vec_id"], batch["point"], pa.array(list(leading), pa.list_(pa.float64())), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "point", "leading", "rest"])

    return points.mapInArrow(turned, "vec_id long, point array<int>, leading array<double>, rest double")


def nearest(
    points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point, and the squared distance to it, exactly."""
    centre_leading, centre_rest = axes(centroids.astype(float))
    bound = ((leading[:, None] - centre_leading) ** 2).sum(2) + (rest[:, None] - centre_rest) ** 2
    norms = ((points - axes.mean) ** 2).sum(1)[:, None] + ((centroids - axes.mean) ** 2).sum(1)
    bound -= ROUNDING * (norms + 1)
    cluster = bound.argmin(1)
    distance = ((points - centroids[cluster]) ** 2).sum(1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= distance) & (cluster != number))
        other = ((points[rows] - centroid) ** 2).sum(1)
        closer = (other < distance[rows]) | ((other == distance[rows]) & (number < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = number, other[closer]
    return cluster, distance


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = _matrix(batch, "point", np.int64)
    rest = batch["rest"].to_numpy(zero_copy_only=False)
    return points, *nearest(points, _matrix(batch, "leading", float), rest, centroids, axes)


def moved(table: DataFrame, centroids: np.ndarray, axes: Axes) -> np.ndarray:
    """The centroids at the means, rounded down, of the points nearest to them; those without points stay."""
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                points, cluster, _ = _assigned(batch, centroids, axes)
                np.add.at(total, cluster, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_pydict({"cluster": range(count), "sums": list(total)})

    wide = [F.sum(F.col("sums")[i].cast("decimal(28,0)")) for i in range(width + 1)]
    partial = table.mapInArrow(sums, "cluster long, sums array<long>")
    result = centroids.copy()
    for row in partial.groupBy("cluster").agg(F.array(*wide).alias("sums")).collect():
        *parts, size = map(int, row.sums)
        if size:
            result[row.cluster] = [part // size for part in parts]
    return result


def clusters(
    vectors: DataFrame, width: int = WIDTH, scale: int = SCALE, count: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of every vector, and the centroids.

    The centroids start at the ``count`` vectors whose seeded id has the smallest SHA-256.
    """
    points = stored(scaled(vectors, width, scale), "points")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(drawn, "point").limit(count).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, width)
    axes = Axes(points, width, LEADING)
    table = stored(rotated(points, axes), "rotated")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(table, centroids, axes)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(centroids):
                _, cluster, distance = _assigned(batch, centroids, axes)
                columns = [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored(table.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clustered"), centroids


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each vector with its cluster, the summed distances of the cluster and of all, and the centroid's digest."""
    table, centroids = clusters(read(spark, base, "embeddings", "vec_id", "embedding"))
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    within = {row.cluster: int(row.total) for row in table.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)")).alias("total")).collect()}
    rows = [(i, within.get(i, 0), sum(within.values()), digest) for i, digest in enumerate(digests)]
    # One row for each centroid.
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return table.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
