"""Token ids of a corpus in compressed, checked, randomly readable files.

A range asymmetric numeral system packs ids at close to their entropy. Each
shard has one static table of id frequencies that all of its blocks share; a
block codes whole documents in ``LANES`` interleaved streams, so that encoder
and decoder work on all lanes at once. Every ``EVERY`` steps a checkpoint keeps
the lanes' states, from which readers can start in parallel or in the middle,
and a checksum guards each block. Blocks are rows of a Parquet table: Spark
commits, places and prunes them, and any lost task is simply run again.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.arrays import WHITE, slices, text_bytes
from tillstar.llm.encoding import tokenizer_definition
from tillstar.llm.memo import Memo
from tillstar.llm.scratch import scratch_folder

LANES = 2048
EVERY = 256
#: Frequencies of a table sum up to this; ids may reach up to half of it.
SCALE_BITS = 20
#: Ids that share one frequency table; a longer single document is one shard of its own.
SHARD_IDS = 8 << 20
BLOCK_IDS = 1 << 20

_U64 = np.uint64
_LOW = _U64(1) << _U64(31)

BLOCKS = "first_id long, shard int, block int, start long, doc_ids array<long>, lengths array<int>, table_ids binary, table_counts binary, words binary, checkpoints binary, crc32 long"


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their frequencies, scaled to sum up to ``2 ** SCALE_BITS`` with none at zero."""
    found, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    scaled = 1 + (counts * ((total - len(found)) / counts.sum())).astype(np.int64)
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return found.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(ids: np.ndarray, found: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Code ids in reverse; return the 32-bit words to read forwards, and the checkpoints.

    A checkpoint holds the position in the words and the state of every lane
    before the step it stands for; the first one stands for step 0.
    """
    place = np.zeros(int(found[-1]) + 1, np.int64)
    place[found] = np.arange(len(found))
    steps = -(-len(ids) // LANES)
    padded = np.zeros(steps * LANES, np.int64)
    padded[: len(ids)] = place[ids]
    frequency = counts.astype(_U64)[padded].reshape(steps, LANES)
    start = (np.cumsum(counts) - counts).astype(_U64)[padded].reshape(steps, LANES)
    limit = frequency << _U64(63 - SCALE_BITS)
    state = np.full(LANES, _LOW, _U64)
    words: list[np.ndarray] = []
    written, marks = 0, []
    for k in range(steps - 1, -1, -1):
        full = state >= limit[k]
        if full.any():
            words.append((state[full] & _U64(0xFFFFFFFF)).astype(np.uint32)[::-1])
            written += len(words[-1])
            state[full] >>= _U64(32)
        quotient = state // frequency[k]
        state += quotient * (_U64(1 << SCALE_BITS) - frequency[k]) + start[k]
        if k % EVERY == 0:
            marks.append((written, state.copy()))
    stream = np.concatenate(words)[::-1] if words else np.zeros(0, np.uint32)
    checkpoints = b"".join(np.uint64(written - w).tobytes() + s.tobytes() for w, s in reversed(marks))
    return stream.astype("<u4").tobytes(), checkpoints


def decode_block(size: int, table_ids: bytes, table_counts: bytes, words: bytes, checkpoints: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of a block of ``size`` ids, read from the nearest checkpoint."""
    last = size if last is None else min(last, size)
    if last <= first:
        return np.zeros(0, np.uint32)
    found, symbols, frequency, start = _decoding_table(table_ids, table_counts)
    stream = np.frombuffer(words, "<u4")
    mark = first // LANES // EVERY
    entry = np.frombuffer(checkpoints, _U64).reshape(-1, LANES + 1)[mark]
    position, state = int(entry[0]), entry[1:].copy()
    steps = range(mark * EVERY, -(-last // LANES))
    out = np.empty((len(steps), LANES), np.uint32)
    mask = _U64((1 << SCALE_BITS) - 1)
    for row in range(len(steps)):
        slot = state & mask
        at = symbols[slot]
        out[row] = found[at]
        state = frequency[at] * (state >> _U64(SCALE_BITS)) + slot - start[at]
        low = np.flatnonzero(state < _LOW)
        if len(low):
            state[low] = (state[low] << _U64(32)) | stream[position : position + len(low)].astype(_U64)
            position += len(low)
    skipped = first - mark * EVERY * LANES
    return out.reshape(-1)[skipped : skipped + last - first]


@functools.lru_cache(maxsize=2)
def _decoding_table(table_ids: bytes, table_counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    found, counts = np.frombuffer(table_ids, "<u4"), np.frombuffer(table_counts, "<u4")
    return found, np.repeat(np.arange(len(found), dtype=np.int32), counts), counts.astype(_U64), (np.cumsum(counts) - counts).astype(_U64)


def unit_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before each white space that follows another character, where byte-level splitting always has a border.

    The three-byte characters with a lead byte of E1 to E3 and the two-byte ones with C2 include rarer white
    space, which may belong to a run that goes on; there is no cut behind them.
    """
    white = np.append(WHITE[data], False)
    cut = white.copy()
    cut[1:] &= ~white[:-1]
    cut[2:] &= np.append(data, np.uint8(0))[:-2] != 0xC2
    cut[3:] &= ~np.isin(np.append(data, np.uint8(0))[:-3], [0xE1, 0xE2, 0xE3])
    cut[offsets] = True
    cut[len(data)] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class UnitEncoder:
    """Encodes texts with the tokenizers library, each distinct unit once."""

    def __init__(self, definition: str):
        library = Tokenizer.from_str(definition)

        def compute(spans: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
            rows = [x.ids for x in library.encode_batch_fast([x.decode() for x in spans], add_special_tokens=False)]
            lengths = np.fromiter(map(len, rows), np.int64, len(rows))
            return np.fromiter((t for row in rows for t in row), np.uint32, int(lengths.sum())), lengths

        self.memo = Memo(compute)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's followed by ``end_id``, and each text's number of ids."""
        data, offsets = text_bytes(texts)
        starts, ends, firsts = unit_spans(data, offsets)
        ids, lengths = self.memo.rows(data, starts, ends)
        sums = np.concatenate([[0], np.cumsum(lengths)])[firsts]
        return np.insert(ids.astype(np.uint32), sums[1:], end_id), np.diff(sums) + 1


@functools.lru_cache(maxsize=2)
def unit_encoder(definition: str) -> UnitEncoder:
    return UnitEncoder(definition)


def _shard_rows(shard: int, part: int, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray, start: int) -> Iterator[dict]:
    found, counts = frequency_table(ids)
    ends, first = np.cumsum(lengths), 0
    while first < len(doc_ids):
        begin = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_IDS, "right")))
        own = ids[begin : ends[last - 1]]
        words, checkpoints = encode_block(own, found, counts)
        yield {
            "first_id": doc_ids[first], "shard": shard, "block": part, "start": start + int(begin), "doc_ids": doc_ids[first:last],
            "lengths": lengths[first:last].astype(np.int32), "table_ids": found.astype("<u4").tobytes(), "table_counts": counts.astype("<u4").tobytes(),
            "words": words, "checkpoints": checkpoints, "crc32": zlib.crc32(own.astype("<u4").tobytes()),
        }
        first, part = last, part + 1


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int, partitions: int | None = None) -> None:
    """Encode documents and write their ids to ``path`` in ascending order of ``doc_id``.

    ``documents`` needs ``doc_id`` and ``text``; rows without an id are left
    out, rows that share an id are written one after another, and a null or
    empty text has only the end id. ``path`` must not exist yet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = unit_encoder(definition), TaskContext.get().partitionId()
        schema = pa.schema([
            ("first_id", pa.int64()), ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
            ("table_ids", pa.binary()), ("table_counts", pa.binary()), ("words", pa.binary()), ("checkpoints", pa.binary()), ("crc32", pa.int64()),
        ])
        held, size, start, part = [], 0, 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, size, start, part
            doc_ids, ids, lengths = (np.concatenate(x) for x in zip(*held, strict=True))
            for row in _shard_rows(shard, part, doc_ids, ids, lengths, start):
                part += 1
                yield pa.RecordBatch.from_pylist([row], schema)
            held, size, start = [], 0, start + size

        for batch in slices(batches, "text"):
            ids, lengths = encoder.encode(batch.column(1), end_id)
            held.append((batch.column(0).to_numpy(), ids, lengths))
            size += len(ids)
            if size >= SHARD_IDS:
                yield from flush()
        if held:
            yield from flush()

    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    by_id = rows.repartitionByRange(partitions, "doc_id") if partitions else rows.repartitionByRange("doc_id")
    by_id.sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` as little-endian 32-bit integers.

    Raises an error in the task that finds a block whose ids don't fit its checksum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = decode_block(int(lengths.sum()), row["table_ids"], row["table_counts"], row["words"], row["checkpoints"]).astype("<u4")
                raw = ids.tobytes()
                if zlib.crc32(raw) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
                ends = np.cumsum(lengths)
                pieces = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(pieces, pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.min("first_id").alias("first"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # One row for each range partition of the writer: few, whatever the corpus holds.
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("first", "shard")) - F.col("size")).alias("before"))
    shifted = blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before")).select(*blocks.columns)
    return shifted.mapInArrow(run, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, size and checksum."""
    path = f"{scratch_folder(spark)}/token-files"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_definition("byte_bpe_50k.json"), end_id=0)
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
