"""A bounded memory of what was computed for each distinct span of text.

A corpus repeats its words far more often than it brings new ones, so
encoders compute each distinct word once per Python worker and look the
others up by their 64-bit hash, whole columns at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from tillstar.llm.arrays import gather, span_hashes


class Memo:
    """Rows of variable length, kept by span hash.

    ``compute`` takes distinct spans as bytes and returns a flat array and the
    length of each span's row. Beyond ``limit`` spans the memory starts anew,
    which costs time but changes no result.
    """

    def __init__(self, compute: Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000):
        self._compute, self._limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._values: np.ndarray | None = None

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All spans' rows one after another, and the length of each."""
        keys, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = self._known(keys)
        if (at < 0).any():
            if len(self._keys) > self._limit:
                self._clear()
                at = self._known(keys)
            new = at < 0
            raw = data.tobytes()
            spans = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            self._add(keys[new], *self._compute(spans))
            at = self._known(keys)
        if not len(keys):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        own = at[inverse]
        return gather(self._values, self._starts[own], self._lengths[own]), self._lengths[own]

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        found = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        found[inside] = self._keys[at[inside]] == keys[inside]
        return np.where(found, at, -1)

    def _add(self, keys: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
        held = 0 if self._values is None else len(self._values)
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.insert(self._starts, at, held + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._values = values if self._values is None else np.concatenate([self._values, values])
