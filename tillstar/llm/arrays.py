"""Vectorised text helpers over the UTF-8 bytes of Arrow string columns.

Operators that need their own inner loop receive Arrow batches from Spark and
work on whole columns at a time: words are byte spans, a word's identity is a
64-bit hash, and shingles are hashes over runs of word hashes. Nothing here
looks at more than one slice of a partition, so memory stays bounded by
``SLICE_BYTES`` and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time; a longer single text is one slice.
SLICE_BYTES = 4 << 20

#: The same where many arrays are as long as the text.
SMALL_SLICE_BYTES = 1 << 20

#: Bytes hashed at a time, so that the powers below stay in the CPU's cache.
HASH_BYTES = 1 << 18

_U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = values.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, _U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U64))
_UP, _DOWN = _powers(_STEP, HASH_BYTES), _powers(_STEP_INVERSE, HASH_BYTES)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each text starts (one more entry ends the last). Null is empty."""
    column = pc.fill_null(column, "").cast(pa.binary()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return everything[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most ``limit`` bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
    # Workers outlive their tasks, and what they hold on to is missing elsewhere.
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without white space), and each text's first word (one more entry ends the last)."""
    solid = np.concatenate([~WHITE[data], [False]])
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[offsets] = solid[offsets]
    inner = offsets[offsets > 0] - 1
    last[inner] = solid[inner]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes have equal hashes wherever they stand. Spans ascend."""
    out = np.empty(len(starts), _U64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, origin + HASH_BYTES - 1, "right")))
        piece = data[origin : ends[stop - 1]]
        fits = len(piece) < HASH_BYTES
        up = _UP if fits else _powers(_STEP, len(piece) + 1)
        down = _DOWN if fits else _powers(_STEP_INVERSE, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, _U64)
        np.cumsum(_BYTE_CODES[piece] * up[: len(piece)], out=sums[1:])
        begin, end = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[end] - sums[begin]) * down[begin] + (end - begin).astype(_U64)
        at = stop
    return mix(out)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring word hashes, by its start; runs may cross texts."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, _U64)
    out = words[:count].copy()
    for k in range(1, length):
        out *= _U64(_STEP)
        out += words[k : k + count]
    return mix(out)


def run_starts(firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs that lie inside one text, and how many each text has."""
    counts = np.maximum(np.diff(firsts) - length + 1, 0)
    return spread(firsts[:-1], counts), counts


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers ``start, start + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges of ``values``."""
    return values[spread(starts, lengths)]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and all others unchanged."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of consecutive pieces of ``data`` that end at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return column.cast(pa.binary())
