"""Find passages of benchmark items in documents.

Each item is compared with document windows of its own size. Windows and items
have SimHash fingerprints; an index over blocks of their bits finds every item
within a Hamming radius of a window, and the exact similarity of weighted
shingles decides. A window that is similar enough shares shingles with its
item, so only windows that line up a shared shingle get a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import gather, lower_ascii, run_hashes, run_starts, slices, span_hashes, spread, text_bytes, word_spans
from tillstar.llm.scratch import written

_U64 = np.uint64

#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_A_PASS = 20_000
#: Bits in which fingerprints may differ, out of 64. At a similarity of 0.8 they differ in 13 on average, with a standard deviation of 3.
RADIUS = 24
BLOCKS = 4


def fingerprints(shingles: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """SimHash of each range of shingle hashes: bit by bit, what most of them have. No range is empty."""
    bits = np.unpackbits(gather(shingles, starts, lengths).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    votes = np.add.reduceat(bits, np.cumsum(lengths) - lengths, axis=0)
    return np.packbits(2 * votes > lengths[:, None], axis=1).view(_U64).reshape(-1)


def within_radius(windows: np.ndarray, items: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of fingerprints that differ in at most ``radius`` bits.

    If two fingerprints do, then in one of their blocks they differ in at most
    a block's share of the radius. Each block's index has the items by value,
    so a window's block is compared with distinct values only.
    """
    found = []
    for k in range(BLOCKS):
        shift, mask = _U64(k * 64 // BLOCKS), _U64((1 << 64 // BLOCKS) - 1)
        values, inverse = np.unique((items >> shift) & mask, return_inverse=True)
        order = np.argsort(inverse, kind="stable")
        counts = np.bincount(inverse)
        firsts = np.cumsum(counts) - counts
        for at in range(0, len(windows), 256):
            own = (windows[at : at + 256] >> shift) & mask
            w, v = np.nonzero(np.bitwise_count(own[:, None] ^ values) <= radius // BLOCKS)
            w, i = np.repeat(w + at, counts[v]), order[spread(firsts[v], counts[v])]
            close = np.bitwise_count(windows[w] ^ items[i]) <= radius
            found.append(w[close] * len(items) + i[close])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // max(len(items), 1), pairs % max(len(items), 1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over total weight; a shingle weighs as much as it occurs."""
    keys, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(inverse[: len(a)], minlength=len(keys)), np.bincount(inverse[len(a) :], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


@dataclass
class Items:
    """Items of one shingle length: their shingles, where each shingle stands, and their fingerprints."""

    length: int
    ids: np.ndarray
    sizes: np.ndarray
    shingles: list[np.ndarray]

    def __post_init__(self) -> None:
        flat = np.concatenate(self.shingles)
        counts = np.array([len(x) for x in self.shingles])
        order = np.argsort(flat, kind="stable")
        self.keys, self.firsts = np.unique(flat[order], return_index=True)
        self.counts = np.diff(np.append(self.firsts, len(flat)))
        self.item = np.repeat(np.arange(len(counts)), counts)[order]
        self.offset = spread(np.zeros(len(counts), np.int64), counts)[order]
        self.prints = fingerprints(flat, np.cumsum(counts) - counts, counts)

    def search(self, words: np.ndarray, firsts: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item, first word, number of words and similarity of each matching window."""
        hashes = run_hashes(words, self.length)
        at, _ = run_starts(firsts, self.length)
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        shared = self.keys[place] == hashes[at]
        at, place = at[shared], place[shared]
        if not len(at):
            return
        lined = spread(self.firsts[place], self.counts[place])
        at = np.repeat(at, self.counts[place])
        doc = np.searchsorted(firsts, at, "right") - 1
        size = np.minimum(self.sizes[self.item[lined]], firsts[doc + 1] - firsts[doc])
        start = np.clip(at - self.offset[lined], firsts[doc], firsts[doc + 1] - size)
        start, size = np.unique(np.stack([start, size]), axis=1)
        lengths = size - self.length + 1
        for w, i in zip(*within_radius(fingerprints(hashes, start, lengths), self.prints), strict=True):
            similarity = weighted_similarity(hashes[start[w] : start[w] + lengths[w]], self.shingles[i])
            if similarity >= least:
                doc = int(np.searchsorted(firsts, start[w], "right")) - 1
                yield doc, int(self.ids[i]), int(start[w] - firsts[doc]), int(size[w]), similarity


def prepare_items(items: Sequence[tuple[int, str | None]], length: int) -> list[Items]:
    """Items by shingle length; one of fewer words than ``length`` is a single shingle. Items without words are left out."""
    groups: dict[int, list[tuple[int, int, np.ndarray]]] = {}
    for item_id, text in items:
        data, offsets = text_bytes(pa.array([text], pa.string()))
        data = lower_ascii(data)
        starts, ends, _ = word_spans(data, offsets)
        if len(starts) and item_id is not None:
            own = min(length, len(starts))
            groups.setdefault(own, []).append((item_id, len(starts), run_hashes(span_hashes(data, starts, ends), own)))
    return [Items(k, np.array([x[0] for x in v]), np.array([x[1] for x in v]), [x[2] for x in v]) for k, v in groups.items()]


def _item_passes(benchmark: DataFrame, length: int) -> Iterator[list[Items]]:
    """Items of one pass after another, so that the driver never holds the whole benchmark. Without items there is no pass."""
    rows = ((r.item_id, r.text) for r in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator())
    for items in batched(rows, ITEMS_A_PASS):
        yield prepare_items(items, length)


def _search(batch_text: pa.Array, groups: Sequence[Items], least: float) -> list[tuple[int, int, int, int, float]]:
    """The best window for each text and item."""
    data, offsets = text_bytes(batch_text)
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    best: dict[tuple[int, int], tuple[int, int, int, int, float]] = {}
    for group in groups:
        for row in group.search(words, firsts, least):
            if row[:2] not in best or row[4] > best[row[:2]][4]:
                best[row[:2]] = row
    return list(best.values())


def find_items(documents: DataFrame, benchmark: DataFrame, length: int = 5, least: float = 0.8) -> DataFrame:
    """Passages of benchmark items in documents.

    Args:
        documents: ``doc_id`` and ``text``; other columns are left out. Null and empty texts match nothing.
        benchmark: ``item_id`` and ``text``, the items to look for. The driver
            prepares them, ``ITEMS_A_PASS`` for each pass over the documents; what
            a pass finds is written before the next one's items are read. Repeated rows count once.
        length: Words in a shingle.
        least: Similarity from which a window counts as the item.

    Returns:
        ``doc_id``, ``item_id``, ``start`` and ``n_words`` of the most similar window, and its ``similarity``.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, start long, n_words long, similarity double"
    passes: list[DataFrame] = []
    for groups in _item_passes(benchmark, length):
        if passes:
            passes[-1] = written(passes[-1])

        def run(batches: Iterator[pa.RecordBatch], groups: Sequence[Items] = groups) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                hits = _search(batch.column(1), groups, least)
                own = batch.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                columns = [pa.array([h[k] for h in hits], pa.int64()) for k in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays([own, *columns, pa.array([h[4] for h in hits], pa.float64())], ["doc_id", "item_id", "start", "n_words", "similarity"])

        passes.append(rows.mapInArrow(run, schema))
    return reduce(DataFrame.unionByName, passes, documents.sparkSession.createDataFrame([], schema))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 5, least: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that hold no passage of a benchmark item.

    Null and empty texts hold none and stay. Each row is judged on its own, also where rows share an id.
    """
    for count, groups in enumerate(_item_passes(benchmark, length)):
        if count:
            documents = written(documents)

        def run(batches: Iterator[pa.RecordBatch], groups: Sequence[Items] = groups) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[h[0] for h in _search(batch.column("text"), groups, least)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark's items in all documents."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
