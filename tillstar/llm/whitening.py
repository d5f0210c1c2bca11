"""Whiten embedding vectors: centred, uncorrelated components of variance one.

Each task adds up the products of its own vectors, so that only matrices of
the vectors' length are shuffled. The covariance is split into its components
on Spark's driver, and the resulting projection goes to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.scratch import written
from tillstar.llm.spectral import eigenvectors
from tillstar.llm.vectors import lists, matrix, usable_vectors

#: Vector entries are multiplied by this, rounded down and shifted by ``OFFSET``.
SCALE, OFFSET = 64, 1_000_000

#: Vectors worked on at a time.
ROWS = 8192


@dataclass
class Whitening:
    """A fitted projection.

    ``components`` holds unit eigenvectors of the covariance as columns, by
    falling eigenvalue; ``count`` and ``sums`` are those of the vectors that
    it was fitted on, and ``total`` is the sum of all eigenvalues.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean. The mean's whole part goes first, in whole numbers, so that nothing is lost to rounding."""
        whole = np.array([s // self.count for s in self.sums])
        rest = np.array([s % self.count / self.count for s in self.sums])
        return (vectors - whole).astype(np.float64) - rest

    def apart(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance from the mean times ``count`` squared, which is a whole number; null where a 64-bit integer can't hold it."""
        whole, rest = np.array([divmod(s, self.count) for s in self.sums]).T
        apart = self.count * (vectors - whole) - rest
        fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
        return pa.array((apart * apart).sum(1), mask=~fits)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """One row of whitened components for each vector."""
        return self.centred(vectors) @ self.components / np.sqrt(self.values)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64) + OFFSET


def covariance(table: DataFrame, width: int, count: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the products of all pairs of columns, over ``count``; ``rows`` turns stored vectors into centred ones."""
    upper = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                piece = batch.column(0).slice(start, ROWS)
                y = rows(matrix(piece, len(piece[0])))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "total"])

    out = np.zeros((width, width))
    for cell, total in table.select("x").mapInArrow(add, "cell long, total double").groupBy("cell").sum("total").collect():
        out[upper[0][cell], upper[1][cell]] = out[upper[1][cell], upper[0][cell]] = total / count
    return out


def fit_whitening(distinct: DataFrame, length: int, components: int) -> Whitening | None:
    """Fit on a table of vectors ``x`` of whole numbers. None if it has no rows.

    Components whose variance is nothing but rounding are left out.
    """
    sums = distinct.select(F.posexplode("x").alias("position", "x")).groupBy("position").agg(F.count("*"), F.sum(F.col("x").cast("decimal(20,0)"))).collect()
    if not sums:
        return None
    found = Whitening(sums[0][1], [int(total) for _, _, total in sorted(sums)], np.zeros((length, 0)), np.zeros(0), 0.0)
    spread = covariance(distinct, length, found.count, found.centred)
    values, vectors = eigenvectors(spread)
    used = int((values[:components] > length * np.finfo(float).eps * max(values[0], 0)).sum())
    found.components, found.values, found.total = vectors[:, :used], values[:used], float(np.trace(spread))
    return found


def whiten_vectors(table: DataFrame, vector: str = "embedding", id: str = "vec_id", components: int = 16) -> tuple[DataFrame, Whitening | None, float]:
    """Whiten all usable vectors; equal vectors count once in the fit.

    Entries are multiplied by ``SCALE``, rounded down and shifted by
    ``OFFSET``. Unusable vectors (see ``usable_vectors``) are left out. Rows
    that share an id, or have none, are all kept. Without usable vectors, or
    where all are equal, there are no components and no whitened rows of any length.

    Returns:
        A table with the id, ``deviation`` (see ``Whitening.apart``) and
        ``whitened`` (list of components); the fitted projection; and the largest
        entry by which the whitened fit's covariance misses the identity.
    """
    vectors, length = usable_vectors(table, vector, (id,))
    own = vectors.schema[0].dataType.simpleString()
    vectors = vectors.toDF("id", "vector")

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(whole_numbers(matrix(batch.column(1), length)), pa.int64())], ["id", "x"])

    rows = vectors.mapInArrow(rounded, f"id {own}, x array<long>")
    distinct = written(rows.select("x").distinct())
    fitted = fit_whitening(distinct, length, components)
    if fitted is None:
        return rows.select(F.col("id").alias(id), F.lit(None).cast("long").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")), None, 0.0
    used = fitted.components.shape[1]
    miss = np.abs(covariance(distinct, used, fitted.count, fitted.apply) - np.eye(used)).max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), length)
            yield pa.RecordBatch.from_arrays([batch.column(0), fitted.apart(x), lists(fitted.apply(x), pa.float64())], ["id", "deviation", "whitened"])

    return rows.mapInArrow(project, f"id {own}, deviation long, whitened array<double>").withColumnRenamed("id", id), fitted, float(miss)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of all embeddings, one row for each, with how far each vector lies from the mean."""
    whitened, fitted, miss = whiten_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    count = fitted.count if fitted else 0
    shares = [float(v / fitted.total) for v in fitted.values] if fitted else []
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    explained = F.element_at(F.array(*[F.lit(s) for s in shares]).cast("array<double>"), F.col("k") + 1)
    return rows.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(miss).alias("identity_error"))
