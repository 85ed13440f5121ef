"""Centroid clustering (Lloyd's algorithm) in exact whole numbers, pruned by Ptolemy's inequality.

For any four points, d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|. With fixed
pivots p and q, the distances of a vector to all pivots never change, so they are stored beside it
once. In each round a few products then bound its distance to every centroid from below, and only
centroids that may still be the nearest are compared component by component.
The driver sees sums for each centroid, never a vector beyond the first centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscope.llm.frames import list_parts
from tripscope.session import work_dir

PIVOTS = 5
ROUNDING = 1e-12  # relative; far above the error of a few products of doubles
LARGEST = 1 << 26  # squared distances of up to 256 components then stay below 2**62


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((rows - p).astype(float)**2).sum(axis=1)) for p in points], axis=1)


def choose_pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` different ones of ``points`` that lie far apart: each is the farthest from those before it."""
    chosen = points[:1]
    while len(chosen) < min(n, len(points)):
        nearest = _distances(points, chosen).min(axis=1)
        if not nearest.max():
            break
        chosen = np.concatenate([chosen, points[[nearest.argmax()]]])
    return chosen


def nearest_centroids(rows: np.ndarray, cached: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row, the first of equally near ones, and its squared distance.

    ``cached`` holds the distances of the rows to the pivots. Bounds are rounded down, so they never rule out the nearest.
    """
    apart, known = _distances(pivots, pivots), _distances(centroids, pivots)
    lower = np.zeros((len(rows), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, other = np.outer(cached[:, p], known[:, q]), np.outer(cached[:, q], known[:, p])
        np.maximum(lower, (np.abs(one - other) - ROUNDING * (one + other)) / apart[p, q], out=lower)
    lower = lower**2 * (1 - ROUNDING)
    cluster = lower.argmin(axis=1)
    best = ((rows - centroids[cluster])**2).sum(axis=1)
    for c, centroid in enumerate(centroids):
        near = np.flatnonzero((lower[:, c] <= best) & (cluster != c))
        distance = ((rows[near] - centroid)**2).sum(axis=1)
        closer = (distance < best[near]) | ((distance == best[near]) & (c < cluster[near]))
        cluster[near[closer]], best[near[closer]] = c, distance[closer]
    return cluster, best


def cluster_vectors(vectors: DataFrame, starts: list[list[int]], rounds: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Cluster vectors of whole numbers around ``starts``; returns (id, cluster, distance) for each row, and the final centroids.

    A round assigns every vector to its nearest centroid (ties: the first) and moves each centroid to the mean of its vectors,
    rounded down in each component; one without vectors stays. ``distance`` is squared, and exact.
    All vectors need the length of the starts, no nulls, and components below 2**26 in size; larger
    ones are an error. Repeated rows and ids count each time. An empty table, or no starts, gives an empty result.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    kind = points.schema["id"].dataType.simpleString()
    if not starts:
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long"), []
    centroids = np.array(starts, dtype=np.int64)
    pivots, width = choose_pivots(centroids), centroids.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list_parts(batch["vector"])[0].reshape(-1, width)
            if rows.size and max(rows.max(), -rows.min()) >= LARGEST:
                raise ValueError(f"a vector has a component of {LARGEST} or more in size")
            cached = _distances(rows, pivots).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(pivots), pa.int32()), pa.array(cached))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists], ["id", "vector", "cached"])

    path = work_dir(spark, "pivot-distances")
    points.mapInArrow(measure, f"id {kind}, vector array<long>, cached array<double>").write.parquet(path)
    stored = spark.read.parquet(path)

    def assign(around: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = list_parts(batch["vector"])[0].reshape(-1, width)
        return rows, *nearest_centroids(rows, list_parts(batch["cached"])[0].reshape(len(rows), -1), pivots, around)

    def sums_of(around: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(around), dtype=np.int64), np.zeros(around.shape, dtype=np.int64)
            for batch in batches:
                rows, cluster, _ = assign(around, batch)
                counts += np.bincount(cluster, minlength=len(around))
                np.add.at(sums, cluster, rows)
            some = np.flatnonzero(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * width, pa.int32()), pa.array(sums[some].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]), lists], ["cluster", "n", "sums"])
        return add

    for _ in range(rounds):
        parts = stored.mapInArrow(sums_of(centroids), "cluster int, n long, sums array<long>")
        totals = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
            F.sum("part").alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for r in totals.collect():  # a number for each component of each centroid
            centroids[r["cluster"], r["at"]] = r["total"] // r["n"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(centroids, batch)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return stored.mapInArrow(place, f"id {kind}, cluster int, distance long"), centroids.tolist()


def run_cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all embeddings in steps of 1/256, from starts picked by a hash, with the inertia of each cluster."""
    usable = (F.size("embedding") == 64) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable).select("vec_id", steps.alias("embedding"))
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256), "embedding").limit(40)
    placed, centroids = cluster_vectors(vectors, [r["embedding"] for r in drawn.collect()])
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row for each cluster
    about = [(c, total, sum(inertia.values()), sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, total in inertia.items()]
    described = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
