"""Compress vectors to short codes: one codebook entry for each part of a vector.

Codebooks are fitted in rounds that assign every part to its nearest entry and
then move each entry to the mean of its parts. Most parts keep their entry from
one round to the next, so each part remembers its closest entries in order, a
lower bound on the distance of each, and one outer bound for all others. When
entries move, bounds shrink by as much. Only where a bound no longer rules out
another entry are distances worked out again, in whole numbers: for the
remembered entries if the outer bound still holds, otherwise for all. How many
entries are remembered follows from how many were needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.scratch import written
from tillstar.llm.vectors import lists, matrix, usable_vectors

#: Vector components are multiplied by this and rounded down.
SCALE = 256

#: Largest whole number a component may become, so that squared distances stay exact.
LARGEST = 1 << 22

#: Vectors worked on at a time.
ROWS = 8192

#: Bound of a part that remembers all entries.
NO_OTHERS = (1 << 31) - 1


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} can't be compressed exactly")
    return scaled.astype(np.int64)


def _roots(squares: np.ndarray) -> np.ndarray:
    """Square roots, rounded down."""
    roots = np.floor(np.sqrt(squares.astype(np.float64))).astype(np.int64)
    return roots - (roots * roots > squares)


def _ranked(parts: np.ndarray, book: np.ndarray, entries: np.ndarray | None = None) -> np.ndarray:
    """Squared distance of each part to all entries or to its own ``entries``, each with the entry's index in the last eight bits."""
    if entries is None:
        apart = (parts * parts).sum(1)[:, None] - 2 * (parts @ book.T) + (book * book).sum(1)
        return (apart << 8) | np.arange(len(book))
    return (((parts[:, None] - book[entries]) ** 2).sum(2) << 8) | entries


def assign_all(parts: np.ndarray, book: np.ndarray, remember: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest entries of each part in order, and the bounds after each."""
    ranked = _ranked(parts, book)
    if remember >= len(book):
        ranked.sort(axis=1)
        bounds = np.full((len(parts), len(book)), NO_OTHERS)
        bounds[:, :-1] = _roots(ranked[:, 1:] >> 8)
        return ranked & 255, bounds
    ranked = np.partition(ranked, remember, axis=1)[:, : remember + 1]
    ranked.sort(axis=1)
    return ranked[:, :-1] & 255, _roots(ranked[:, 1:] >> 8)


def assign_again(parts: np.ndarray, book: np.ndarray, near: np.ndarray, bounds: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``assign_all`` for entries that have ``moved``, from what each part remembers; and how many bounds each part failed."""
    count = near.shape[1]
    bounds = bounds.copy()
    # The bound after the last remembered entry holds for all others, whichever of them moved most.
    bounds[:, :-1] -= moved[near[:, 1:]]
    bounds[:, -1] = np.where(bounds[:, -1] == NO_OTHERS, NO_OTHERS, bounds[:, -1] - moved.max())
    bounds = np.maximum(np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1], 0)
    own = ((parts - book[near[:, 0]]) ** 2).sum(1)
    failed = (own[:, None] >= bounds * bounds).sum(1)
    near = near.copy()
    some = np.flatnonzero((failed > 0) & (failed < count))
    if len(some):
        ranked = np.sort(_ranked(parts[some], book, near[some]), axis=1)
        near[some] = ranked & 255
        bounds[some, :-1] = np.minimum(_roots(ranked[:, 1:] >> 8), bounds[some, -1:])
    every = np.flatnonzero(failed == count)
    if len(every):
        near[every], bounds[every] = assign_all(parts[every], book, count)
    return near, bounds, failed


def _needed(failed: np.ndarray, count: int, least: int) -> int:
    """How many entries to remember next: as many as sufficed for nine tenths of the parts that needed any of them."""
    sufficed = failed[(failed > 0) & (failed < count)]
    return int(np.clip(np.quantile(sufficed, 0.9) + 1 if len(sufficed) else 1, least, count))


def _movement(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How far each entry of each part has moved, rounded up."""
    return _roots(((old - new) ** 2).sum(2)) + 1


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay.

    Every task adds up its own parts, so what is shuffled and read here depends on the size of the codebooks alone.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in _pieces(batches):
            x, entry = matrix(batch.column(0), parts * width).reshape(-1, parts, width), matrix(batch.column(1), parts)
            for p in range(parts):
                counts[p] += np.bincount(entry[:, p], minlength=entries)
                for w in range(width):
                    sums[p, :, w] += np.bincount(entry[:, p], x[:, p, w], entries).astype(np.int64)
        used = np.flatnonzero(np.repeat(counts.reshape(-1), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.reshape(-1)[used]), pa.array(np.repeat(counts.reshape(-1), width)[used])], ["cell", "total", "parts"])

    totals = assigned.select("x", F.slice("near", 1, parts)).mapInArrow(add, "cell long, total long, parts long")
    books = books.copy().reshape(-1)
    for cell, total, count in totals.groupBy("cell").agg(F.sum("total"), F.sum("parts")).collect():
        books[cell] = total // count
    return books.reshape(parts, entries, width)


def compress_vectors(
    table: DataFrame, vector: str = "embedding", id: str = "vec_id", keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks they refer to.

    Components are multiplied by ``SCALE`` and rounded down, and vectors are
    cut into ``parts`` equal parts. Codebooks start with the vectors of
    smallest ids and hold up to ``entries`` (256 at most) entries. Unusable vectors (see
    ``usable_vectors``) are left out. Rows that share an id are all kept; for
    the start they count in the order of their vectors, and null ids last.
    Distances that are equal go to the entry of smaller index. A table without usable
    vectors gives no codes and empty codebooks.

    Returns:
        A written table with the id, the columns in ``keep``, ``code`` (list of
        entry indexes) and ``error`` (sum of squared distances), and an array
        ``[part, entry, position]`` of whole numbers.
    """
    if entries > 256:
        raise ValueError("a codebook has 256 entries at most")
    vectors, length = usable_vectors(table, vector, (id, *keep))
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    width, names = length // parts, [id, *keep]
    # The columns that pass through get names of their own, so that they can't clash with the working columns.
    vectors = vectors.toDF(*[f"own{k}" for k in range(len(names))], "vector")
    own = vectors.schema[: len(names)]
    first = vectors.orderBy(F.col("own0").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = whole_numbers(np.array([row[0] for row in first], np.float64).reshape(len(first), parts, width)).transpose(1, 0, 2)
    count = books.shape[1]
    start, least = max(1, count // 8), max(1, count // 16)

    def remembered(x: np.ndarray, near: list[np.ndarray], bounds: list[np.ndarray], columns: list[pa.Array]) -> pa.RecordBatch:
        # Rank after rank, each with all parts, so that the entries assigned come first.
        flat = [lists(np.stack(v, 2).reshape(len(x), -1), kind) for v, kind in ((near, pa.int16()), (bounds, pa.int32()))]
        return pa.RecordBatch.from_arrays([*columns, lists(x.reshape(len(x), -1), pa.int32()), *flat], [*own.names, "x", "near", "bounds"])

    def assign_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            x = whole_numbers(matrix(batch.column(len(names)), length)).reshape(-1, parts, width)
            near, bounds = zip(*[assign_all(x[:, p], books[p], start) for p in range(parts)], strict=True)
            yield remembered(x, near, bounds, batch.columns[: len(names)])

    def assign_next(old: np.ndarray, new: np.ndarray, last: bool):
        moved = _movement(old, new)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _by_length(_pieces(batches), len(names) + 1):
                x = matrix(batch.column(len(names)), length).astype(np.int64).reshape(-1, parts, width)
                ranks = len(batch.column(len(names) + 1)[0]) // parts
                near, bounds = (matrix(batch.column(len(names) + k), ranks * parts).astype(np.int64).reshape(-1, ranks, parts) for k in (1, 2))
                found = [assign_again(x[:, p], new[p], near[:, :, p], bounds[:, :, p], moved[p]) for p in range(parts)]
                if last:
                    code = np.stack([f[0][:, 0] for f in found], 1)
                    error = sum(((x[:, p] - new[p][code[:, p]]) ** 2).sum(1) for p in range(parts))
                    yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], lists(code, pa.int16()), pa.array(error)], [*own.names, "code", "error"])
                    continue
                need = _needed(np.concatenate([f[2] for f in found]), ranks, least)
                # A bound covers all entries of its rank and beyond, so the last one kept is the new outer bound.
                yield remembered(x, [f[0][:, :need] for f in found], [f[1][:, :need] for f in found], batch.columns[: len(names)])

        return run

    own_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own)
    state_schema = f"{own_schema}, x array<int>, near array<smallint>, bounds array<int>"
    code_schema = f"{own_schema}, code array<smallint>, error long"
    if not count:
        return table.sparkSession.createDataFrame([], code_schema).toDF(*names, "code", "error"), np.zeros((parts, 0, 0), np.int64)
    state = written(vectors.mapInArrow(assign_first, state_schema))
    for k in range(rounds):
        moved = _moved_books(state, books)
        last = k == rounds - 1
        state = written(state.mapInArrow(assign_next(books, moved, last), code_schema if last else state_schema))
        books = moved
    return state.toDF(*names, "code", "error"), books


def _by_length(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches where the length of a list column changes: earlier tasks chose for themselves how much to remember."""
    for batch in batches:
        lengths = np.diff(batch.column(column).offsets.to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to codes of sixteen bytes, with each code's error and that of its label."""
    codes, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    labels = codes.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    code = F.concat_ws("", F.transform("code", lambda x: F.lpad(F.lower(F.hex(x.cast("long"))), 2, "0")))
    joined = codes.join(labels, F.col("label").eqNullSafe(F.col("name")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
