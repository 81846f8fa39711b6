"""Clusters of embeddings around centroids, in exact integer arithmetic.

Vectors and centroids go through the Walsh-Hadamard transform, which keeps distances up to a factor
and moves what most tells vectors apart into few numbers. A vector is compared over its coarse
coefficients first. The centroid ahead there is compared in full, and every centroid whose partial
distance already exceeds that is left out; the others are compared over ever finer coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplytrail.llm.storage import stored

DIMENSIONS = 64
SCALE = 1024
# Coefficients compared after each step.
STEPS = (8, 16, 32, 64)
LARGEST = 2**63 - 1
# Up to here, sums of squares over all coefficients fit 64 bits; beyond, Python integers are used.
SMALL = 2**24


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, without scaling."""
    width = 1
    while width < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, width)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows = rows.reshape(len(rows), -1)
        width *= 2
    return rows


def coarse_first() -> np.ndarray:
    """The coefficients in order of how often their pattern changes sign."""
    patterns = transform(np.eye(DIMENSIONS, dtype=np.int64))
    return (np.diff(patterns, axis=0) != 0).sum(axis=0).argsort(kind="stable")


ORDER = coarse_first()


def whole_numbers(embeddings: np.ndarray) -> np.ndarray:
    """Components in units of 1 / SCALE, rounded down; none beyond 2^62 either way."""
    with np.errstate(over="ignore"):
        numbers = np.clip(np.floor(embeddings * SCALE), -(2.0**62), 2.0**62).astype(np.int64)
    return numbers if np.abs(numbers).max(initial=0) <= SMALL else numbers.astype(object)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point, the first of equally near ones, and its squared distance."""
    kind = np.result_type(points, centroids)
    points, centroids = (transform(x.astype(kind))[:, ORDER] for x in (points, centroids))
    rows = np.arange(len(points))
    sums = np.zeros((len(points), len(centroids)), dtype=kind)
    left = np.ones(sums.shape, dtype=bool)
    low = 0
    for high in STEPS:
        row, centroid = np.nonzero(left)
        apart = points[row, low:high] - centroids[centroid, low:high]
        sums[row, centroid] += (apart * apart).sum(axis=1)
        if low == 0:
            ahead = sums.argmin(axis=1)
            rest = points[:, high:] - centroids[ahead, high:]
            limit = sums[rows, ahead] + (rest * rest).sum(axis=1)
        left &= (sums <= limit[:, None]).astype(bool)
        low = high
    # The limit is the distance of a centroid that stays, so every one left out is farther away.
    best = np.where(left, sums, sums.max(initial=0) + 1).argmin(axis=1)
    return best, sums[rows, best] // DIMENSIONS


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield batch, whole_numbers(batch["embedding"].flatten().to_numpy().reshape(-1, DIMENSIONS))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids as the mean of their vectors, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, points in matrices(batches):
            cluster, _ = nearest(points, centroids)
            for number in np.unique(cluster).tolist():
                mine = points[cluster == number]
                sums = mine.astype(object).sum(axis=0) if mine.dtype == object else mine.sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * DIMENSIONS, pa.int32()),
                        pa.array(range(DIMENSIONS), pa.int32()),
                        pa.array([str(x) for x in sums.tolist()]),
                        pa.array([len(mine)] * DIMENSIONS, pa.int64()),
                    ],
                    ["cluster", "component", "sum", "size"],
                )

    sums = (
        vectors.mapInArrow(add_up, "cluster int, component int, sum string, size long")
        .groupBy("cluster", "component")
        .agg(F.sum(F.col("sum").cast("decimal(38)")).alias("sum"), F.sum("size").alias("size"))
    )
    new = centroids.astype(object)
    # One row for each component of each centroid.
    for row in sums.collect():
        new[row["cluster"], row["component"]] = int(row["sum"]) // row["size"]
    return new if np.abs(new).max() > SMALL else new.astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector.

    Vectors need exactly 64 components, none null or non-finite; others are left out. Components
    count in whole units of 1/1024. The first centroids are the vectors with the smallest hash of
    ``seed:vec_id``, ties broken by their components; with fewer vectors than ``clusters`` there are
    as many centroids as vectors. A vector without an id is clustered, but starts a cluster only if
    too few have one. ``distance`` is squared; it and its sums end at the largest 64-bit integer.
    Repeated rows count each; an empty table gives an empty result. Other columns are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", embedding.alias("embedding")).where((F.size(embedding) == DIMENSIONS) & ~odd)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(key.asc_nulls_last(), "embedding").limit(clusters).collect()
    if first:
        centroids = whole_numbers(np.array([row["embedding"] for row in first]))
        for _ in range(rounds):
            centroids = moved(kept.select("embedding"), centroids)
    else:
        centroids = np.zeros((1, DIMENSIONS), dtype=np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in matrices(batches):
            cluster, distance = nearest(points, centroids)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"],
                    pa.array(cluster, pa.int32()),
                    pa.array(np.minimum(distance, LARGEST).astype(np.int64)),
                ],
                ["vec_id", "cluster", "distance"],
            )

    ids = kept.withColumn("vec_id", F.col("vec_id").cast("long"))
    assigned = stored(ids.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    total = F.sum(F.col("distance").cast("decimal(38)"))
    # One row for each centroid.
    by_cluster = assigned.groupBy("cluster").agg(total.alias("sum"))
    whole = F.sum("sum").over(Window.partitionBy(F.lit(0)))
    names = [
        (at, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for at, row in enumerate(centroids.tolist())
    ]
    digests = assigned.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")

    def as_long(value: Column) -> Column:
        return F.least(value, F.lit(LARGEST)).cast("long")

    facts = by_cluster.withColumn("all", whole).join(digests, "cluster")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        as_long(F.col("sum")).alias("cluster_inertia"),
        as_long(F.col("all")).alias("inertia"),
        "centroid_sha256",
    )
