import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import whitening


def embeddings(spark, tmp_path, rows):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("deviation", F.lit("clash"))
    frame.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def expected(vectors):
    """Exact deviations and, by a dense solver, the whitened rows and the shares of the variance."""
    x = np.floor(64 * np.float32(vectors).astype(float)).astype(int) + 1_000_000
    far = len(x) * x - x.sum(0)
    centred = far / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return (far ** 2).sum(1), centred @ vectors[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


@pytest.mark.parametrize("width", [5, 80])
def test_equals_a_dense_solver(spark, tmp_path, width):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, width)) * np.linspace(3, 1, width)).round(3)
    vectors[17] = vectors[4]
    odd = [(900, None), (901, [None] + [1.0] * (width - 1)), (902, [float("nan")] * width), (903, [float("inf")] * width),
           (904, []), (905, [1.0])]
    path = embeddings(spark, tmp_path, list(enumerate(vectors.tolist())) + odd)
    rows = whitening.whitened_embeddings(spark, path).orderBy("vec_id", "component").collect()
    count = min(width, whitening.COMPONENTS)
    assert [(r.vec_id, r.component) for r in rows] == [(i, c + 1) for i in range(300) for c in range(count)]
    deviation, whitened, share = expected(vectors)
    got = np.array([r.whitened for r in rows]).reshape(300, count)
    sign = np.sign((got * whitened[:, :count]).sum(0))
    assert np.abs(got * sign - whitened[:, :count]).max() < 1e-8
    assert [r.deviation for r in rows[::count]] == deviation.tolist()
    assert np.allclose([r.explained for r in rows[:count]], share[:count], rtol=1e-9)
    assert {r.n for r in rows} == {300} and max(r.identity_error for r in rows) < 1e-10


def test_equal_variances_are_certified(spark):
    """All directions but a few are equally strong, so a filter alone cannot tell them apart."""
    vectors = (np.vstack([np.eye(70), -np.eye(70)]) * 1000).astype(int)
    vectors[:3] *= 5
    frame = spark.createDataFrame([(v,) for v in vectors.tolist()], "vector array<bigint>")
    fitted = whitening.fit_whitening(frame, "vector", 70, components=10)
    centred = vectors - vectors.mean(0)
    covariance = centred.T @ centred / len(vectors)
    assert np.allclose(fitted.variances, np.linalg.eigvalsh(covariance)[::-1][:10])
    assert np.allclose(covariance @ fitted.components, fitted.components * fitted.variances)
    assert fitted.identity_error < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_gives_no_components(spark, tmp_path, rows):
    assert whitening.whitened_embeddings(spark, embeddings(spark, tmp_path, rows)).count() == 0
