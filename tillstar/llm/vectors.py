"""Reading embedding vectors for the operators that work on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",), nonzero: bool = False) -> tuple[DataFrame, int]:
    """The rows that have a usable vector, as ``keep`` and ``vector``, and the vectors' length.

    A vector is left out if it is null or empty, has null or non-finite
    entries or, with ``nonzero``, only zeros. Where lengths differ, only
    vectors of the most common length are used, the longer one at a tie. A
    table without usable vectors has length 0.
    """
    vectors = table.select(*[F.col(c) for c in keep], F.col(vector).cast("array<double>" if "double" in table.schema[vector].dataType.simpleString() else "array<float>").alias("vector"))
    # NaN counts as larger than infinity, and a null entry makes the test null.
    vectors = vectors.where((F.size("vector") > 0) & F.forall("vector", lambda x: F.abs(x) < float("inf")))
    if nonzero:
        vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    common = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common["length"] if common else 0
    return vectors.where(F.size("vector") == length), length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    rows, length = values.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * length
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.reshape(-1), kind))
