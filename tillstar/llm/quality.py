"""Quality rules for documents, cheapest and most decisive first.

A document is rejected if any rule rejects it, so the order of the rules
changes only the time they take. It is set from a sample: each rule's cost and
share of rejections are measured, and rules run in the order of rejections per
second, each only on the documents that the earlier ones left.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import SMALL_SLICE_BYTES, WHITE, mix, run_hashes, run_starts, slices, span_hashes, text_bytes, word_spans

#: Marks that markup, tables and broken extractions leave in prose.
SYMBOLS = b"#*$%&|<>"

#: Documents on which costs and rejections of the rules are measured, and most characters of one. The sample
#: decides only in which order rules run.
SAMPLE_ROWS, SAMPLE_CHARS = 1000, 100_000


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    any_[order] = same | np.append(same[1:], False)
    return any_, later


@dataclass
class Texts:
    """Texts and what rules ask about them, worked out on demand."""

    column: pa.Array
    data: np.ndarray = field(init=False)
    offsets: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.data, self.offsets = text_bytes(self.column)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return word_spans(self.data, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words[2])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points that are not white space."""
        return _count(~WHITE[self.data] & ((self.data & 0xC0) != 0x80), self.offsets)

    @cached_property
    def unspaced_chars(self) -> np.ndarray:
        """Code points of scripts without spaces between words: Chinese, Japanese, Thai, Lao, Tibetan, Burmese and Khmer."""
        lead, second = self.data, np.append(self.data[1:], np.uint8(0))
        flags = (lead >= 0xE3) & (lead <= 0xE9)
        flags |= (lead == 0xE0) & (second >= 0xB8)
        flags |= (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
        flags |= (lead == 0xEF) & ((second >= 0xA4) & (second <= 0xAB) | (second >= 0xBC))
        flags |= (lead == 0xF0) & (second >= 0xA0)
        return _count(flags, self.offsets)

    @cached_property
    def other_letters(self) -> np.ndarray:
        """Letters beyond ASCII, without the blocks of punctuation, symbols and emoji."""
        lead, second = self.data, np.append(self.data[1:], np.uint8(0))
        flags = (lead >= 0xC3) & ~((lead == 0xE2) & (second < 0xB0)) & ~((lead == 0xE3) & (second == 0x80)) & ~((lead == 0xF0) & (second == 0x9F))
        return _count(flags, self.offsets)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return _count(np.isin(np.arange(256), list(SYMBOLS))[self.data], self.offsets)

    @cached_property
    def lines(self) -> np.ndarray:
        """Each text's lines with a word."""
        return _count(self._line_flags[0], self._line_flags[2])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        return _count(self._line_flags[1], self._line_flags[2])

    @cached_property
    def _line_flags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        breaks = np.append(self.data == 0x0A, False)
        first = np.concatenate([[False], breaks[:-1]])
        first[self.offsets] = True
        first[len(self.data)] = False
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(self.data))
        firsts = np.searchsorted(starts, self.offsets)
        # A line's hash leaves out the break that ends it.
        ends = ends - breaks[ends - 1] if len(ends) else ends
        solid = np.concatenate([[0], np.cumsum(~WHITE[self.data])])
        worded = solid[ends] > solid[starts]
        keys = span_hashes(self.data, starts, ends) ^ mix(np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)))
        later = np.zeros(len(starts), bool)
        later[worded] = _repeated(keys[worded])[1]
        return worded, later, firsts

    @cached_property
    def n_same_words(self) -> np.ndarray:
        """Words that equal the word before them."""
        starts, ends, firsts = self.words
        hashes = span_hashes(self.data, starts, ends)
        same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
        same[firsts[firsts < len(same)]] = False
        return _count(same, firsts)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside five-word windows that their text has more than once."""
        starts, ends, firsts = self.words
        hashes = run_hashes(span_hashes(self.data, starts, ends), 5)
        at, counts = run_starts(firsts, 5)
        often = at[_repeated(hashes[at] ^ mix(np.repeat(np.arange(len(counts)), counts)))[0]]
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, often, 1)
        np.add.at(depth, often + 5, -1)
        return _count(np.cumsum(depth[:-1]) > 0, firsts)

    @cached_property
    def base_failed(self) -> np.ndarray:
        """Under ten runs between white space, or a fifth of it repeats itself."""
        return (self.n_words < 10) | self._repetitive

    @property
    def _repetitive(self) -> np.ndarray:
        return 100 * self.n_repeat_words > 20 * self.n_words

    @cached_property
    def short_or_repetitive(self) -> np.ndarray:
        """Like ``base_failed``, but two characters of a script without spaces count as a word."""
        return (self.n_words + self.unspaced_chars // 2 < 10) | self._repetitive


def _shouting(texts: Texts) -> np.ndarray:
    """Most ASCII letters are capitals, and most letters are ASCII: a few abbreviations in another script say nothing."""
    upper = _count((texts.data >= 65) & (texts.data <= 90), texts.offsets)
    lower = _count((texts.data >= 97) & (texts.data <= 122), texts.offsets)
    return (upper > lower) & (upper + lower > texts.other_letters)


def _incompressible(texts: Texts) -> np.ndarray:
    """Looks like random or encoded data: deflate saves less than a tenth of 1,000 bytes or more."""
    out = np.zeros(len(texts.n_words), bool)
    for k in np.flatnonzero(np.diff(texts.offsets) >= 1000):
        own = texts.data[texts.offsets[k] : texts.offsets[k + 1]].tobytes()
        out[k] = len(zlib.compress(own, 1)) > 0.9 * len(own)
    return out


#: Name and test of each rule; a test says which texts it rejects.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "short or repetitive": lambda t: t.short_or_repetitive,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "shouting": _shouting,
    "stuttering": lambda t: 4 * t.n_same_words > t.n_words,
    "repeated lines": lambda t: 2 * t.n_dup_lines > t.lines,
    "word length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars - t.unspaced_chars > 15 * t.n_words),
    "incompressible": _incompressible,
}


def measure_rules(documents: DataFrame, text_column: str = "text", rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second of work, highest first, measured on up to ``rows`` documents."""

    text = documents[text_column].alias("text")
    # Taking a few rows reads only as many partitions as it needs.
    taken = documents.select(text).where(F.length("text") <= SAMPLE_CHARS).take(rows)
    sample = pa.table({"text": pa.array([row.text for row in taken], pa.string())})
    gain = {}
    for name, test in RULES.items():
        began, rejected = time.perf_counter(), 0
        for batch in slices(sample.to_batches(), "text", SMALL_SLICE_BYTES):
            rejected += int(test(Texts(batch.column(0))).sum())
        gain[name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(RULES, key=lambda name: -gain[name])


def passes(column: pa.Array, order: Sequence[str]) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only what the earlier ones left."""
    left = np.arange(len(column))
    texts = Texts(column)
    for name in order:
        rejected = RULES[name](texts)
        if rejected.any():
            left = left[~rejected]
            texts = Texts(column.take(pa.array(left)))
        if not len(left):
            break
    out = np.zeros(len(column), bool)
    out[left] = True
    return out


def keep_good_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with all their columns. A null text counts as empty, which is too short."""
    order = measure_rules(documents, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, SMALL_SLICE_BYTES):
            yield batch.filter(pa.array(passes(batch.column(text_column), order)))

    return documents.mapInArrow(run, documents.schema)


def score_quality(documents: DataFrame) -> DataFrame:
    """What the basic rules count in each text, and whether the document is kept.

    Needs ``doc_id`` and ``text`` and leaves out other columns. Null and empty
    texts have zero counts and fail; rows with equal ids are judged alone.
    """
    order = measure_rules(documents)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            texts = Texts(batch.column(1))
            counts = [pa.array(getattr(texts, name), pa.int64()) for name in names]
            failed = texts.base_failed
            kept = np.zeros(len(failed), bool)
            left = np.flatnonzero(~failed)
            kept[left] = passes(batch.column(1).take(pa.array(left)), [x for x in order if x != "short or repetitive"])
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(failed), pa.array(kept)], ["doc_id", *names, "base_failed", "kept"])

    schema = f"doc_id long, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean"
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count what the quality rules look at in every document, and say which documents are kept."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
