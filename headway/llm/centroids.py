"""Clustering of integer vectors around centroids, searched from coarse to fine.

A Walsh-Hadamard transform of whole numbers is exact and keeps distances up to
a constant factor, but gathers what long stretches of a vector have in common
in its first coefficients. A search for the nearest centroid adds up squared
differences from those on. As such a sum only grows, a centroid drops out as
soon as its sum is beyond the whole distance of the most promising one. All
coefficients are added for those that stay, so every assignment is exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.tables import read_table
from headway.llm.vectors import is_finite, matrix, total, whole_numbers
from headway.session import stored

WIDTH = 64
CENTROIDS = 16
ROUNDS = 3
SCALE = 64
#: With entries up to this, no sum of squared differences leaves 64 bits.
LARGEST = 1 << 21
#: Coefficients added before centroids are compared, from coarse to fine.
STEPS = (4, 16, 32, 64)
#: Vectors compared at once.
ROWS_AT_ONCE = 4096


def hadamard(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows with the fewest changes of sign first."""
    rows = np.ones((1, 1))
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(1))]


def transform(rows: np.ndarray) -> np.ndarray:
    """Coefficients of each row, coarse ones first; sums of whole numbers below 2**53 are exact in floating point."""
    return (rows.astype(np.float64) @ hadamard(rows.shape[1]).T).astype(np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and the squared distance, both given by their coefficients.

    Of equally near centroids the one with the smaller number counts.
    """
    found, distance = np.zeros(len(points), np.int32), np.zeros(len(points), np.int64)
    for first in range(0, len(points), ROWS_AT_ONCE):
        part = points[first:first + ROWS_AT_ONCE]
        begin = STEPS[0]
        reached = np.square(part[:, None, :begin] - centroids[:, :begin]).sum(2)
        guess = reached.argmin(1)
        bound = np.square(part - centroids[guess]).sum(1)
        point, centroid = np.nonzero(reached <= bound[:, None])
        reached = reached[point, centroid]
        for end in STEPS[1:]:
            reached = reached + np.square(part[point, begin:end] - centroids[centroid, begin:end]).sum(1)
            stays = reached <= bound[point]
            point, centroid, reached, begin = point[stays], centroid[stays], reached[stays], end
        order = np.lexsort((centroid, reached, point))
        best = order[np.searchsorted(point, np.arange(len(part)))]
        found[first:first + len(part)] = centroid[best]
        distance[first:first + len(part)] = reached[best] // points.shape[1]
    return found, distance


def fit_centroids(vectors: DataFrame, column: str, start: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move the ``start`` centroids to the rounded-down means of their vectors, ``rounds`` times.

    ``column`` holds the coefficients (see :func:`with_coefficients`), while
    centroids are given and returned as plain vectors. One without vectors stays.
    """
    count, width = start.shape
    centroids = start
    for _ in range(rounds):
        now = transform(centroids)

        def part(rows: np.ndarray) -> np.ndarray:
            cluster, _ = nearest(rows, now)
            sums = np.zeros((count, width + 1), np.int64)
            for c in range(count):
                own = rows[cluster == c]
                sums[c] = np.append(own.sum(0), len(own))
            return sums.ravel()

        sums = total(vectors, column, width, count * (width + 1), "bigint", part).reshape(count, width + 1)
        size = sums[:, -1:]
        means = np.array([[int(x) for x in row] for row in sums[:, :-1]], object) @ hadamard(width).astype(int).astype(object)
        means = np.array(means // (width * np.maximum(size, 1).astype(object)), np.int64).reshape(count, width)
        centroids = np.where(size > 0, means, centroids)
    return centroids


def with_coefficients(vectors: DataFrame, column: str, keep: list[str], width: int = WIDTH) -> DataFrame:
    """The ``keep`` columns with the ``coefficients`` of each vector, whole numbers of a length that is a power of two."""
    return _mapped(vectors, column, keep, width, "coefficients array<bigint>", lambda rows: [
        pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.array(transform(rows).ravel()))])


def assign(vectors: DataFrame, column: str, centroids: np.ndarray, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with the ``cluster`` of each vector and its squared ``distance``; ``column`` holds coefficients."""
    goal = transform(centroids)
    return _mapped(vectors, column, keep, centroids.shape[1], "cluster int, distance bigint",
                   lambda rows: [pa.array(x) for x in nearest(rows, goal)])


def _mapped(vectors: DataFrame, column: str, keep: list[str], width: int, added: str, compute) -> DataFrame:
    new = T._parse_datatype_string(added)
    keep = [c for c in keep if c not in new.names]
    source = vectors.select(*keep, F.col(column).alias("__vector"))
    schema = T.StructType([source.schema[c] for c in keep] + new.fields)

    def run(batches):
        for batch in batches:
            columns = compute(matrix(batch.column(len(keep)), width))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def clustered_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Every finite embedding of 64 entries with its cluster, its squared distance and the spread of the clusters.

    The first centroids are the vectors whose ids have the smallest hashes, so
    a table of fewer vectors has fewer clusters, and an empty one no rows.
    Entries beyond 32,768 on either side count as that.
    """
    table = read_table(spark, path, "embeddings")
    kept = table.where(is_finite(F.col("embedding")) & (F.size("embedding") == WIDTH))
    numbers = kept.select("vec_id", whole_numbers(F.col("embedding"), SCALE, LARGEST).alias("vector"))
    first = numbers.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector")
    start = np.array([r.vector for r in first.limit(CENTROIDS).collect()], np.int64).reshape(-1, WIDTH)
    vectors = stored(with_coefficients(numbers, "vector", ["vec_id"]), "coefficients")
    centroids = fit_centroids(vectors, "coefficients", start) if len(start) else start
    found = stored(assign(vectors, "coefficients", centroids, ["vec_id"]), "clusters")
    spread = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, spread.get(c, 0), sum(spread.values()), d) for c, d in enumerate(digests)],
                                     "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                               "centroid_sha256")
