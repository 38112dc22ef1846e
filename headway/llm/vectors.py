"""Vectors of whole numbers, and sums over all of them.

Sums of whole numbers do not depend on the order of rows, so jobs that add up
vectors give the same result for every partitioning and after every retry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite entries."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def whole_numbers(vector: Column, scale: int, limit: int) -> Column:
    """Every entry times ``scale``, rounded down; beyond ``limit`` on either side it counts as the limit."""
    def whole(x: Column) -> Column:
        scaled = x.cast("double") * float(scale)
        return F.floor(F.greatest(F.least(scaled, F.lit(float(limit))), F.lit(float(-limit))))
    return F.transform(vector, whole)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def total(vectors: DataFrame, column: str, width: int, cells: int, kind: str,
          part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all vectors, in one pass.

    ``part`` turns a matrix of vectors into ``cells`` numbers of the ``kind``
    bigint or double. Tasks add up their own rows, so what is shuffled and
    returned depends on the number of cells, not on that of vectors.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(cells, np.int64 if kind == "bigint" else np.float64)
        for batch in batches:
            if batch.num_rows:
                own += part(matrix(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(own)], names=["cell", "amount"])

    sums = vectors.select(column).mapInArrow(run, f"cell bigint, amount {kind}").groupBy("cell").agg(F.sum("amount"))
    out = np.zeros(cells, np.int64 if kind == "bigint" else np.float64)
    for cell, amount in sums.collect():
        out[cell] = amount
    return out
