"""A shard of an n-gram trie in compact, memory-mapped levels.

Contexts and the pointers to their successors never fall, so Elias-Fano codes
keep each of them in little more than two bits above the average gap. A
successor is looked up inside its context's own range only. Counts are
quantised on a logarithmic scale and stand for joint probabilities once they
are divided by the number of training tokens.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Steps of the logarithmic scale for each doubling; one byte reaches 2 ** 31.
STEPS = 8


def quantise(counts: np.ndarray) -> np.ndarray:
    """Codes from 1 for counts from 1, rounded down, and 0 for 0."""
    return np.where(counts > 0, np.floor(np.log2(np.maximum(counts, 1)) * STEPS + 1e-9) + 1, 0).astype(np.uint8)


#: What each code stands for.
LEVELS = np.concatenate([[0.0], 2.0 ** (np.arange(255) / STEPS)])


class EliasFano:
    """A sequence of integers that never falls: low bits as they are, high parts in unary."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, int(np.log2(max(top, 1) / max(size, 1)))) if top > size else 0
        bits = np.zeros((top >> low_bits) + size + 1, np.uint8)
        bits[(values >> low_bits) + np.arange(size)] = 1
        packed = np.packbits(bits, bitorder="little")
        words = np.frombuffer(packed.tobytes() + bytes(-len(packed) % 8), np.uint64)
        kind = np.uint8 if low_bits <= 8 else np.uint16 if low_bits <= 16 else np.uint32
        return cls(size, low_bits, (values & ((1 << low_bits) - 1)).astype(kind), words)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._before, at, "right") - 1
        bits, left = self.high[word].copy(), at - self._before[word]
        place = np.zeros(len(at), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the part of the word that holds the wanted bit
            ones = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            later = left >= ones
            left = np.where(later, left - ones, left)
            bits = np.where(later, bits >> np.uint64(width), bits)
            place += np.where(later, width, 0)
        return ((word * 64 + place - at) << self.low_bits) | self.low[at].astype(np.int64)


def _search(values: EliasFano | np.ndarray, wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in its own range of ascending values, or -1."""
    first, end = first.copy(), last.copy()
    while (open_ := first < end).any():
        middle = (first + end) // 2
        less = np.zeros(len(wanted), bool)
        less[open_] = values[middle[open_]] < wanted[open_]
        first = np.where(open_ & less, middle + 1, first)
        end = np.where(open_ & ~less, middle, end)
    found = first < last
    found[found] = values[first[found]] == wanted[found]
    return np.where(found, first, -1)


class TrieShard:
    """Successors of contexts with their quantised counts; contexts and successors are 32-bit tags."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` ascend and hold the context's tag above the successor's."""
        contexts, firsts = np.unique(keys >> np.uint64(32), return_index=True)
        self.contexts = EliasFano.encode(contexts.astype(np.int64))
        self.pointers = EliasFano.encode(np.append(firsts, len(keys)).astype(np.int64))
        self.successors = self._mapped((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        self.codes = self._mapped(quantise(counts))

    @staticmethod
    def _mapped(values: np.ndarray) -> np.ndarray:
        """The values in a file without a name, which the system pages in and out and drops with its last reader."""
        if not len(values):
            return values
        with tempfile.TemporaryFile() as file:
            values.tofile(file)
            file.flush()
            return np.memmap(file, values.dtype, "r", shape=values.shape)

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts of n-grams, 0 for unseen ones."""
        context = (keys >> np.uint64(32)).astype(np.int64)
        wanted = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        out = np.zeros(len(keys), np.uint8)
        if not self.contexts.size:
            return out
        # Distinct contexts are looked up once.
        distinct, inverse = np.unique(context, return_inverse=True)
        node = _search(self.contexts, distinct, np.zeros(len(distinct), np.int64), np.full(len(distinct), self.contexts.size))
        first, last = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
        first[node >= 0], last[node >= 0] = self.pointers[node[node >= 0]], self.pointers[node[node >= 0] + 1]
        at = _search(self.successors, wanted, first[inverse], last[inverse])
        out[at >= 0] = self.codes[at[at >= 0]]
        return out
