import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import centroids


def brute_force(rows):
    """The same clustering by all distances, in whole numbers of Python."""
    ids = [i for i, _ in rows]
    x = np.floor(64 * np.float32([v for _, v in rows]).astype(float)).astype(int)
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest())[:16]
    centre = x[first]
    for turn in range(4):
        distance = ((x[:, None] - centre[None]) ** 2).sum(2)
        cluster = distance.argmin(1)
        if turn < 3:
            centre = np.array([x[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else centre[c]
                               for c in range(len(centre))])
    distance = distance.min(1)
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centre]
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest[c])
                  for i, c, d in zip(ids, cluster, distance))


@pytest.mark.parametrize("count", [1, 5, 700])
def test_equals_brute_force(spark, tmp_path, count):
    draw = np.random.default_rng(count)
    vectors = draw.standard_normal((count, 64)) * 0.2 + draw.integers(0, 3, (count, 1)) * 0.1
    vectors[count // 2:] = np.where(np.arange(64) < 60, vectors[count // 2:], 0).round(1)
    vectors[-count // 3:] = vectors[0]  # a large group of equal vectors
    rows = list(enumerate(vectors.tolist()))
    odd = [(9001, None), (9002, [None] * 64), (9003, [float("nan")] * 64), (9004, [1.0] * 63), (9005, [])]
    (spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("cluster", F.lit("clash"))
     .repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet"))
    found = centroids.clustered_embeddings(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_search_is_exact_with_ties_and_large_entries():
    draw = np.random.default_rng(0)
    points = draw.integers(-centroids.LARGEST, centroids.LARGEST, (500, 64))
    centres = np.vstack([points[:6], points[:6], np.full((2, 64), centroids.LARGEST), np.full((1, 64), -centroids.LARGEST)])
    cluster, distance = centroids.nearest(centroids.transform(points), centroids.transform(centres))
    every = ((points[:, None].astype(object) - centres[None].astype(object)) ** 2).sum(2)
    assert cluster.tolist() == [int(np.argmin(row)) for row in every] and distance.tolist() == every.min(1).tolist()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert centroids.clustered_embeddings(spark, str(tmp_path)).count() == 0
