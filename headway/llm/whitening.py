"""Whitening of embeddings along their leading principal components.

The components are found by subspace iteration with a Chebyshev filter. A
block of directions Q, wider than the number of components wanted, is sent to
the tasks; each returns its share of XᵀXQ over its centred rows, so the
covariance is never built and a pass moves a few small matrices whatever the
number of rows. A polynomial of such products keeps directions of small
variance down and lets the wanted ones grow. The block is then made orthogonal
(QR) and turned to its best directions (Rayleigh-Ritz), and the last product
shows how far each one is from a true component. This repeats until all wanted
ones are certified.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.tables import read_table
from headway.llm.vectors import is_finite, matrix, total, whole_numbers
from headway.session import stored

COMPONENTS = 32
#: Products of a filter between two orthogonalisations.
DEGREE = 12
#: Products that look for the least variance, where it matters.
PROBES = 8
#: Largest distance of a certified component from its product, relative to the largest variance.
TOLERANCE = 2e-14
#: Least share of the total variance that a component has; below it only rounding is left.
LEAST_SHARE = 1e-12

SCALE = 64
SHIFT = 1_000_000
LARGEST = 1 << 31


class Whitening(NamedTuple):
    """A fitted transform: row count, column sums, components (as columns), their variances and the total variance.

    ``identity_error`` is the largest absolute entry of the whitened rows'
    covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    variance: float
    identity_error: float


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of each entry from the mean, exactly."""
    return rows * n - sums


def fit_whitening(vectors: DataFrame, column: str, width: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``column``, vectors of ``width`` whole numbers (array<bigint>) without nulls.

    The table is read once for each product, so store it first. Components
    come by falling variance; those without variance are left out, so an empty
    table or equal rows give none.
    """
    tally = total(vectors, column, width, width + 1, "bigint", lambda rows: np.append(rows.sum(0), len(rows)))
    sums, n = tally[:-1], int(tally[-1])
    if not n:
        return Whitening(0, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = _deviations(rows, n, sums) / n
            return (centred.T @ (centred @ block)).ravel()
        return total(vectors, column, width, block.size, "double", part).reshape(block.shape) / n

    variance = total(vectors, column, width, 1, "double",
                     lambda rows: np.array([np.square(_deviations(rows, n, sums) / n).sum()]))[0] / n
    draw = np.random.default_rng(0)
    block = np.linalg.qr(draw.standard_normal((width, min(width, components + components // 2))))[0]
    before, least = np.inf, None
    while True:
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = min(components, block.shape[1])
        largest = max(values[0], 0.0)
        error = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        if error <= TOLERANCE * largest or block.shape[1] == width:
            break
        if error > before / 10:  # unwanted directions are nearly as strong: a wider block tells them apart
            more = min(width, block.shape[1] * 2) - block.shape[1]
            block = np.linalg.qr(np.hstack([block, draw.standard_normal((width, more))]))[0]
            before = np.inf
            continue
        before = error
        edge = max(values[-1], 0.0)
        if least is None:  # where variances differ much, nothing is gained over 0
            least = _least_variance(product, width, draw) if edge > largest / 4 else 0.0
        block = np.linalg.qr(_filtered(product, block, image, min(least, 0.99 * edge), edge, largest))[0]
    kept = np.flatnonzero(values[:wanted] > LEAST_SHARE * variance)
    block, image, values = block[:, kept], image[:, kept], values[kept]
    scale = np.sqrt(values)
    covariance = (block / scale).T @ (image / scale)
    return Whitening(n, sums, block, values, float(variance),
                     float(np.abs(covariance - np.eye(len(kept))).max(initial=0.0)))


def _least_variance(product, width: int, draw: np.random.Generator) -> float:
    """About the smallest variance, from a few Lanczos steps: their estimate less the error that it shows."""
    basis, images = draw.standard_normal((width, 1)), np.zeros((width, 0))
    basis /= np.linalg.norm(basis)
    while True:
        images = np.hstack([images, product(basis[:, -1:])])
        rest = images[:, -1]
        for _ in range(2):
            rest = rest - basis @ (basis.T @ rest)
        size = np.linalg.norm(rest)
        if images.shape[1] == PROBES or size <= TOLERANCE * np.linalg.norm(images[:, -1]):
            break
        basis = np.hstack([basis, rest[:, None] / size])
    values, turn = np.linalg.eigh(basis.T @ images)
    low = turn[:, 0]
    return max(0.0, values[0] - np.linalg.norm(images @ low - values[0] * (basis @ low)))


def _filtered(product, block: np.ndarray, image: np.ndarray, least: float, edge: float, largest: float) -> np.ndarray:
    """The Chebyshev polynomial of the covariance that stays small on variances from ``least`` to ``edge``, times the block.

    Each step is scaled by the polynomial's value at the largest variance,
    which keeps the numbers near 1. ``image`` is the first product.
    """
    middle, half = (edge + least) / 2, (edge - least) / 2
    if not half:
        return image
    first = half / (largest - middle)
    scale = first
    last, block = block, (image - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, block = block, (product(block) - middle * block) * (2 * following / half) - scale * following * last
        scale = following
    return block


def whiten(vectors: DataFrame, column: str, fitted: Whitening, keep: list[str]) -> DataFrame:
    """Project every row on the components, each scaled to variance 1.

    Returns the ``keep`` columns with ``whitened`` (array<double>, one entry a
    component) and ``deviation``: the squared length of n times the row minus
    the column sums, exact, or null where no bigint holds it.
    """
    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    keep = [c for c in keep if c not in ("deviation", "whitened")]
    source = vectors.select(*keep, F.col(column).alias("__vector"))
    schema = T.StructType([source.schema[c] for c in keep] + added)
    n, sums, components, scale = fitted.n, fitted.sums, fitted.components, np.sqrt(fitted.variances)

    def run(batches):
        for batch in batches:
            far = _deviations(matrix(batch.column(len(keep)), len(sums)), n, sums)
            squares = np.square(far.astype(np.float64)).sum(1)
            deviation = pa.array(np.square(far).sum(1), mask=squares >= 2.0 ** 63)
            projected = (far / n) @ components / scale
            bounds = np.arange(len(far) + 1, dtype=np.int32) * projected.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(projected.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], deviation, lists], names=schema.names)

    return source.mapInArrow(run, schema)


def usual_width(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have; of equally common ones the larger."""
    sizes = vectors.groupBy(F.size(column).alias("width")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    return first["width"] if first else 0


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Every finite embedding on the leading components of all of them, a row for each vector and component.

    Vectors that are null or hold null or non-finite entries are left out, as
    are those of another length than most. Repeated rows count as often as
    they occur.
    """
    table = read_table(spark, path, "embeddings").where(is_finite(F.col("embedding")))
    numbers = F.transform(whole_numbers(F.col("embedding"), SCALE, LARGEST), lambda x: x + SHIFT)
    vectors = stored(table.select("vec_id", numbers.alias("vector")), "vectors")
    width = usual_width(vectors, "vector")
    vectors = vectors.where(F.size("vector") == width)
    fitted = fit_whitening(vectors, "vector", width)
    explained = F.array(*[F.lit(float(v / fitted.variance)) for v in fitted.variances]).cast("array<double>")
    rows = whiten(vectors, "vector", fitted, ["vec_id"])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))
