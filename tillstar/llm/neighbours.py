"""Nearest neighbours by counting collisions with the query on random lines.

Rows are dealt into blocks. A block projects its vectors on many random lines and
keeps them sorted along each. A query opens a window around its own place on
every line and counts how often each vector falls into one; vectors that do so
on enough lines are compared with the query in full. Windows start narrow and
widen until they fit the distance of the last neighbour found: a vector nearer
than that would very likely have been counted often enough. Widening counts only
what the windows newly cover.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.vectors import matrix, usable_vectors

#: Random lines, and how many of them a vector must share with a query to be compared.
#: A vector at the windows' distance shares 68 % of the lines on average, and reaches the threshold 9 times in 10;
#: one at nine tenths of that distance does so 98 times in 100.
LINES, THRESHOLD = 64, 39

#: A window reaches this many times the distance it stands for to both sides. It starts with this share of the
#: last distance known and doubles.
REACH, START = 1.0, 1 / 8

#: Vectors that a query is compared with at first, to know how far windows can grow.
PROBES = 256

#: Most rows of a block, and fewest while there are under ``SPREAD`` blocks.
BLOCK_ROWS, LEAST_ROWS, SPREAD = 1 << 17, 1 << 12, 16

#: Most queries that meet a block at once.
QUERY_ROWS = 1 << 17


@dataclass
class SortedLines:
    """Vectors of one block, sorted along random lines."""

    vectors: np.ndarray
    ids: np.ndarray

    def __post_init__(self) -> None:
        length = self.vectors.shape[1]
        self.lines = np.random.default_rng(length).standard_normal((length, LINES))
        places = (self.vectors @ self.lines).T
        self.order = np.argsort(places, axis=1)
        # All lines follow each other on one scale, so that one search finds the windows on all of them.
        self.first, self.last = places.min(), places.max()
        self.offsets = np.arange(LINES) * (2 * (self.last - self.first) + 2)
        self.places = (np.take_along_axis(places, self.order, axis=1) + self.offsets[:, None]).reshape(-1)

    def _window(self, place: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """Where on each line the window around ``place`` begins and ends."""
        base = np.arange(LINES) * len(self.vectors)
        left, right = (np.clip(place + reach, self.first - 0.5, self.last + 0.5) + self.offsets for reach in (-REACH * width, REACH * width))
        return np.searchsorted(self.places, left, "left") - base, np.searchsorted(self.places, right, "right") - base

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest vectors found, but for those with the query's ``own`` id."""
        count = len(self.vectors)
        seen, shared = np.zeros(count, bool), np.zeros(count, np.int64)
        rows, apart = np.zeros(0, np.int64), np.zeros(0)

        def compare(new: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
            seen[new] = True
            new = new[self.ids[new] != own]
            r, d = np.append(rows, new), np.append(apart, np.sqrt(((self.vectors[new] - query) ** 2).sum(1)))
            if len(d) > k:
                near = np.flatnonzero(d <= np.partition(d, k - 1)[k - 1])
                near = near[np.lexsort((self.ids[r[near]], d[near]))][:k]
                r, d = r[near], d[near]
            # With fewer than k others in sight, nothing limits the windows.
            return r, d, d.max() if len(d) == k else np.inf

        rows, apart, limit = compare(np.arange(min(PROBES, count)))
        place = query @ self.lines
        low = high = self._window(place, 0.0)[0]
        width = START * (limit if limit < np.inf else self.last - self.first)
        while not seen.all():
            begin, end = self._window(place, width)
            begin, end = np.minimum(begin, low), np.maximum(end, high)
            sides = [line[a:b] for line, *ends in zip(self.order, begin, low, high, end, strict=True) for a, b in (ends[:2], ends[2:])]
            shared += np.bincount(np.concatenate(sides), minlength=count)
            low, high = begin, end
            rows, apart, limit = compare(np.flatnonzero((shared >= THRESHOLD) & ~seen))
            if limit <= width:
                break
            width = min(2 * width, limit)
        return apart, self.ids[rows]


def nearest_neighbours(table: DataFrame, every: int = 100, k: int = 10, vector: str = "embedding", id: str = "vec_id") -> DataFrame:
    """For each row whose integer id is divisible by ``every``, the ``k`` nearest of all other rows found.

    Nearness is Euclidean distance in double precision, ties go to the smaller
    id. Zero vectors and unusable ones (see ``usable_vectors``) take no part,
    and neither do rows without an id. Rows that share an id count as one row, at
    the smallest distance of any; a row is never its own id's neighbour. Fewer
    than ``k`` other rows are all returned. Without queries or other rows the
    result is empty.

    Returns:
        ``query_id``, ``rank`` from 1, the neighbour's id and ``score``.
    """
    vectors, length = usable_vectors(table.where(F.col(id).isNotNull()), vector, (id,), nonzero=True)
    vectors = vectors.select(F.col(id).cast("long").alias("id"), "vector")
    asked = vectors.where(F.col("id") % every == 0)
    count, queries = vectors.agg(F.count("*"), F.count_if(F.col("id") % every == 0)).first()
    blocks = max(math.ceil(count / BLOCK_ROWS), min(math.ceil(count / LEAST_ROWS), SPREAD), 1)
    groups = max(math.ceil(queries / QUERY_ROWS), 1)
    # Every block of rows meets every group of queries once.
    rows = vectors.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    asked = asked.withColumns({"group": F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))})

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and asked.num_rows:
            lines = SortedLines(matrix(rows["vector"], length).astype(np.float64), rows["id"].to_numpy())
            for own, query in zip(asked["id"].to_numpy(), matrix(asked["vector"], length).astype(np.float64), strict=True):
                apart, ids = lines.nearest(query, own, k)
                found.append((np.full(len(ids), own), ids, apart))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "id", "score"])

    pairs = rows.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(search, "query_id long, id long, score double")
    once = pairs.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"))
