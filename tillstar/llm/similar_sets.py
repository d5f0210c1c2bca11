"""Link documents whose sets of word shingles are nearly the same.

A document's shingles are dealt into blocks by ranges of their hashes, and each block keeps the
parity of its shingles: the exclusive or of their codes. One shingle more or
less changes one block, so the number of blocks that differ never exceeds the
number of shingles that only one of two documents has. Within a band of sizes
that number is bounded for every pair that links; with more blocks than that,
such a pair has equal blocks, and an equality join on blocks misses none. Large
sets get fewer and larger blocks, which miss a pair with a chance below ``MISSED``.
Candidates are verified on their whole sets.

Where very many documents share a block, most turn out to be near copies of one of them. Those that are not
get several times as many blocks, of which each shows only the rarest: it then meets documents that share
something unusual with it, not all those that share what a thousand others have too. Two long documents can still
share thousands of blocks, so a pair is left out wherever both have shared one of the blocks just before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import SMALL_SLICE_BYTES, lower_ascii, mix, run_hashes, run_starts, slices, span_hashes, text_bytes, word_spans
from tillstar.llm.scratch import written
from tillstar.operators.components import connected_components

_U64 = np.uint64

#: Chance that a pair which only just links has no equal block.
MISSED = 1e-15

#: In the second pass, blocks for each shingle by which two linked sets may differ.
FINENESS = 6

#: There, blocks are counted in as many cells, to tell common ones from rare ones.
CELL_BITS = 20

#: How many of a document's earlier groups each of its groups remembers there, at eight bytes each.
REMEMBERED = 8

#: Most ids that are sent to all tasks, at eight bytes each.
BROADCAST_IDS = 1 << 20

#: Length of the sketches that rule pairs out before their sets are read; a multiple of 64.
SKETCH_BITS = 512
_BITS = [f"bits{k}" for k in range(SKETCH_BITS // 64)]


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, one text after another, and how many each has.

    A text of fewer than ``length`` words has one shingle, all its words.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    at, counts = run_starts(firsts, length)
    doc, keys = np.repeat(np.arange(len(counts)), counts), run_hashes(words, length)[at]
    short = np.flatnonzero((counts == 0) & (np.diff(firsts) > 0))
    if len(short):
        whole = [run_hashes(words[firsts[k] : firsts[k + 1]], int(firsts[k + 1] - firsts[k]))[0] for k in short.tolist()]
        at = np.searchsorted(doc, short)
        doc, keys = np.insert(doc, at, short), np.insert(keys, at, np.array(whole, _U64))
    ends = np.searchsorted(doc, np.arange(len(counts) + 1)).tolist()
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        keys[begin:end].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[new], np.bincount(doc[new], minlength=len(counts))


class Bands:
    """Bands of set sizes so that two sets that link lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.step = percent, math.log(100 / (percent - 0.1))

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(sizes, 1)) / self.step + 1e-9).astype(np.int64)

    def blocks(self, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of blocks for pairs whose larger set is in ``band``, and how many of them may be weak."""
        names, inverse = np.unique(band, return_inverse=True)
        found = np.array([self._blocks(int(name)) for name in names], np.int64).reshape(-1, 2)[inverse]
        return found[:, 0], found[:, 1]

    def differ(self, band: np.ndarray) -> np.ndarray:
        """In how many shingles two linked sets can differ whose larger one is in ``band``."""
        top = np.floor(np.exp((band + 1) * self.step) + 1e-6)
        return np.floor((100 - self.percent) / (100 + self.percent) * 2 * top + 1e-6).astype(np.int64)

    @cache
    def _blocks(self, band: int) -> tuple[int, int]:
        """Two linked sets of at most ``top`` shingles differ in at most ``differ``.

        With that many blocks and one more than the weak ones, an equal one is certain. Larger sets have so
        many differences that by the spread of their hashes far fewer blocks do: as few as leave a chance
        below ``MISSED`` that no block with two shingles is free of differences. None is then needed that is weak.
        """
        top = math.floor(math.exp((band + 1) * self.step) + 1e-6)
        differ = math.floor((100 - self.percent) / (100 + self.percent) * 2 * top + 1e-6)
        weak = differ // 4 + (differ > 0)
        certain = differ + 1 + weak
        counts = np.unique(np.geomspace(1, certain, 1000).astype(np.int64))
        common = (self.percent / 100) ** 2 * top / counts
        equal = np.exp(differ * np.log1p(-1 / np.maximum(counts, 2))) * (1 - np.exp(-common) * (1 + common))
        enough = counts[(counts > 1) & (counts * np.log1p(-equal) <= math.log(MISSED))]
        return (int(enough[0]),) * 2 if len(enough) else (certain, weak)


def block_keys(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """``key`` and ``doc_id`` for the parity blocks of each document, in its own band of sizes and in the next.

    Blocks of one shingle or none tell little and are left out, unless a document has more of them than the
    scheme allows for; then both of a pair that only agrees in such blocks have them all.
    """
    bands = Bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            keys, sizes = shingle_sets(batch.column(1), length)
            own, doc = bands.of(sizes), np.repeat(np.arange(len(sizes)), sizes)
            codes = mix(keys + _U64(1))
            for band in (own, own + 1):
                blocks, weak = bands.blocks(band)
                blocks = np.where(sizes > 0, blocks, 0)
                firsts = np.cumsum(blocks) - blocks
                # Each block is a range of hashes, so that a document's ascending shingles are already in its blocks' order.
                block = ((keys >> _U64(32)) * blocks[doc].astype(_U64) >> _U64(32)).astype(np.int64)
                at = firsts[doc] + block
                starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
                filled = at[starts]
                parity, count = np.zeros(int(blocks.sum()), _U64), np.zeros(int(blocks.sum()), np.int64)
                if len(filled):
                    parity[filled] = np.bitwise_xor.reduceat(codes, starts)
                    count[filled] = np.diff(np.append(starts, len(at)))
                owner = np.repeat(np.arange(len(sizes)), blocks)
                poor = np.bincount(owner[count < 2], minlength=len(sizes)) > weak
                use = (count >= 2) | poor[owner]
                place = (np.arange(len(owner)) - firsts[owner]).astype(_U64)
                key = mix(parity + mix(place + (band[owner].astype(_U64) << _U64(32))))[use]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0).take(pa.array(owner[use]))], ["key", "doc_id"])

    return documents.mapInArrow(run, "key long, doc_id long")


def fine_blocks(keys: np.ndarray, sizes: np.ndarray, bands: Bands) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes of all blocks, one document after another, how many blocks each has and in how many two linked sets can differ.

    First for pairs in each document's own band of sizes, then for pairs with a document in the next band.
    Where no difference is possible, there are no blocks.
    """
    own, doc = bands.of(sizes), np.repeat(np.arange(len(sizes)), sizes)
    codes = mix(keys + _U64(1))
    for band in (own, own + 1):
        differ = np.where(sizes > 0, bands.differ(band), 0)
        blocks = FINENESS * differ
        firsts, used = np.cumsum(blocks) - blocks, blocks[doc] > 0
        # Each block is a range of hashes, so that a document's ascending shingles are already in its blocks' order.
        at = firsts[doc[used]] + ((keys[used] >> _U64(32)) * blocks[doc[used]].astype(_U64) >> _U64(32)).astype(np.int64)
        parity = np.zeros(int(blocks.sum()), _U64)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
        if len(starts):
            parity[at[starts]] = np.bitwise_xor.reduceat(codes[used], starts)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        place = (np.arange(len(owner)) - firsts[owner]).astype(_U64)
        yield mix(parity + mix(place + (band[owner].astype(_U64) << _U64(32)))), blocks, differ


def block_levels(documents: DataFrame, length: int, percent: int) -> np.ndarray:
    """How common blocks are, as the binary logarithm of the count in each cell of codes."""
    bands, cells = Bands(percent), 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            for codes, _, _ in fine_blocks(*shingle_sets(batch.column(1), length), bands):
                total += np.bincount((codes >> _U64(64 - CELL_BITS)).astype(np.int64), minlength=cells)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "count"])

    found = documents.mapInArrow(count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    levels = np.zeros(cells, np.uint8)
    levels[found["cell"].to_numpy()] = np.log2(found["count"].to_numpy())
    return levels


def rare_block_keys(documents: DataFrame, length: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``key`` and ``doc_id`` for the rarest parity blocks of each document: enough for any pair that links to share one."""
    bands = Bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            for codes, blocks, differ in fine_blocks(*shingle_sets(batch.column(1), length), bands):
                # A block's level comes first in its key, so that keys are in the order that all documents choose by.
                order = (levels[codes >> _U64(64 - CELL_BITS)].astype(_U64) << _U64(58)) | (codes & _U64((1 << 58) - 1))
                some = np.flatnonzero(blocks)
                ends = np.cumsum(blocks)
                rare = [np.partition(order[end - count : end], most)[: most + 1] for end, count, most in zip(ends[some].tolist(), blocks[some].tolist(), differ[some].tolist(), strict=True)]
                keys = np.concatenate(rare) if rare else np.zeros(0, _U64)
                owner = np.repeat(some, differ[some] + 1)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(owner))], ["key", "doc_id"])

    return documents.mapInArrow(run, "key long, doc_id long")


def _signatures(documents: DataFrame, length: int) -> DataFrame:
    """Each document's number of shingles, a digest of the whole set, and a sketch: for each of ``SKETCH_BITS`` hash values whether an odd number of shingles has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            keys, sizes = shingle_sets(batch.column(1), length)
            place = np.repeat(np.arange(len(sizes)), sizes) * SKETCH_BITS + (mix(keys + _U64(2)) % _U64(SKETCH_BITS)).astype(np.int64)
            odd = np.bincount(place, minlength=len(sizes) * SKETCH_BITS) & 1
            bits = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sizes), -1)
            digest, some = np.zeros(len(sizes), _U64), sizes > 0
            if some.any():
                digest[some] = np.bitwise_xor.reduceat(mix(keys + _U64(3)), (np.cumsum(sizes) - sizes)[some])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(digest.view(np.int64)), *[pa.array(x) for x in bits.T]], ["doc_id", "n", "digest", *_BITS])

    return documents.mapInArrow(run, f"doc_id long, n long, digest long, {', '.join(f'{x} long' for x in _BITS)}")


def _meetings(keys: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``hub``, the smallest id, for groups of documents with an equal key.

    Documents that are much alike meet under very many keys. One group stands for all keys under which the same documents meet.
    """
    by_key = Window.partitionBy("key")
    met = {"n": F.count("*"), "hub": F.min("doc_id"), "members": F.bit_xor(F.xxhash64("doc_id"))}
    keyed = keys.withColumns({name: value.over(by_key) for name, value in met.items()}).where("n > 1")
    return keyed.select(F.xxhash64("n", "hub", "members").alias("key"), "doc_id", "hub").distinct()


def _sided(table: DataFrame, side: str, key: str | None = None) -> DataFrame:
    """``table`` with ``side`` before the names of all columns but ``key``."""
    return table.select(*[F.col(c).alias(c if c == key else f"{side}_{c}") for c in table.columns])


def _near(x: str, y: str, percent: int) -> Column:
    """Whether sizes and sketches of two sets leave room for a link: sketches differ in at most as many bits as the sets do in shingles."""
    small, large = F.least(f"{x}_n", f"{y}_n"), F.greatest(f"{x}_n", f"{y}_n")
    apart = sum((F.bit_count(F.col(f"{x}_{bits}").bitwiseXOR(F.col(f"{y}_{bits}"))) for bits in _BITS), F.lit(0))
    return (100 * small >= percent * large) & (apart * (100 + percent) <= (F.col(f"{x}_n") + F.col(f"{y}_n")) * (100 - percent))


def _apart(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of documents that meet in a group, are in different components and may link.

    ``members`` has each ``key`` and ``doc_id`` once, with its ``component`` and the one that ``most`` of the group are in.
    A pair that meets in many groups isn't wanted from each of them. It is left out where both documents have another
    group in common among their last few before this one. The first group that they have in common always gives the pair.
    """
    before = Window.partitionBy("doc_id").orderBy("key").rowsBetween(-REMEMBERED, -1)
    members = written(members.withColumn("earlier", F.collect_list("key").over(before)).join(sketches, "doc_id"))
    # Of two documents in different components, at least one is outside the component that has most of the group.
    once = (F.col("y_component") == F.col("y_most")) | (F.col("x_doc_id") < F.col("y_doc_id"))
    # As part of the join's condition, all this keeps pairs that can't link, or are known, from ever becoming rows.
    wanted = (F.col("x_component") != F.col("y_component")) & once & _near("x", "y", percent) & ~F.arrays_overlap("x_earlier", "y_earlier")
    pairs = _sided(members.where("component <> most"), "x", "key").join(_sided(members, "y", "key"), "key").where(wanted)
    return pairs.select(F.least("x_doc_id", "y_doc_id").alias("a"), F.greatest("x_doc_id", "y_doc_id").alias("b"))


def _chosen(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in a written table of distinct ones. Up to ``BROADCAST_IDS`` ids go to the texts, which then stay where they are."""
    ids = ids.toDF("doc_id")
    return documents.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _verified(pairs: DataFrame, documents: DataFrame, signatures: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets are similar enough.

    Sketches rule out most others, and equal digests need no second look. Only
    for what is left are the sets built again from the texts. ``b`` brings its
    set to ``a``: where very many documents meet one ``a``, Spark then sees a
    large partition and splits it.
    """
    sides = pairs.join(_sided(signatures, "a"), F.col("a") == F.col("a_doc_id")).join(_sided(signatures, "b"), F.col("b") == F.col("b_doc_id"))
    same = (F.col("a_digest") == F.col("b_digest")) & (F.col("a_n") == F.col("b_n"))
    near = written(sides.where(_near("a", "b", percent)).groupBy("a", "b").agg(F.max(same).alias("same")))
    unsure = near.where("not same").select("a", "b")
    # One selection serves both sides of the pairs, and is a small part of all texts.
    documents = written(_chosen(documents, written(unsure.select(F.explode(F.array("a", "b"))).distinct())))
    hubs = unsure.select("a").distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            keys, sizes = shingle_sets(batch.column(1), length)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], batch.column(0), pa.ListArray.from_arrays(offsets, keys.view(np.int64))], [*batch.schema.names[2:], "doc_id", "shingles"])

    right = documents.join(unsure, F.col("doc_id") == F.col("b")).select("doc_id", "text", "a").mapInArrow(sets, "a long, doc_id long, shingles array<long>")
    left = documents.join(hubs, F.col("doc_id") == F.col("a"), "left_semi").select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")
    both = right.toDF("a", "b", "right").join(left.toDF("a", "left"), "a")
    shared = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    return near.where("same").select("a", "b").unionByName(shared.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b"))


def similar_documents(documents: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """Group documents by links between sets with ``100 * intersection >= percent * union``.

    Needs ``doc_id`` and ``text``; other columns and rows without an id are
    left out. Texts without words have no shingles and no links. Rows that
    share an id count as one document that has the shingles of any of them.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that
        links lead to.

    In each group of equal blocks, all documents are first compared with the
    one of smallest id. Only pairs that this leaves in different components
    are then compared with each other.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signatures = written(_signatures(rows, length))
    shared = written(_meetings(block_keys(rows, length, percent)))
    first = shared.where("hub < doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(_verified(first, rows, signatures, length, percent))
    groups = written(connected_components(links))

    by_key = Window.partitionBy("key")
    by_component = shared.join(groups, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    unsettled = by_component.withColumn("least", F.min("component").over(by_key)).withColumn("most", F.max("component").over(by_key)).where("least < most")
    # Of equal sets in one component, one is enough.
    unsettled = unsettled.select("doc_id", "component").distinct().join(signatures, "doc_id").groupBy("component", "n", "digest", *_BITS).agg(F.min("doc_id").alias("doc_id"))
    unsettled = written(unsettled.drop("digest"))
    texts = written(_chosen(rows, unsettled.select("doc_id").distinct()))
    rare = _meetings(rare_block_keys(texts, length, percent, block_levels(texts, length, percent))).select("key", "doc_id")
    placed = written(rare.join(unsettled.select("doc_id", "component").distinct(), "doc_id"))
    most = placed.groupBy("key", "component").agg(F.count("*").alias("count")).groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("most"), F.count("*").alias("components"))
    mixed = placed.join(most.where("components > 1").drop("components"), "key")
    rest = _apart(mixed, unsettled.drop("component"), percent).distinct().join(first, ["a", "b"], "left_anti")
    late = _verified(rest, texts, signatures, length, percent)
    for side in ("a", "b"):
        late = late.join(groups, F.col(side) == F.col("node"), "left").withColumn(side, F.coalesce("component", side)).select("a", "b")
    joined = connected_components(late).toDF("component", "joined")
    whole = signatures.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).join(joined, "component", "left")
    return whole.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("joined", "component").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are nearly the same."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
