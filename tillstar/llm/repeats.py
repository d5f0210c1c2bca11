"""Remove passages that an earlier document, or an earlier part of the same one, already has.

Comparing all windows of a corpus would shuffle one row for each word. Instead,
every window names one phrase that its own words pick (the one of least hash),
so equal windows name equal phrases. Phrases that recur are confirmed by count
and compiled into Aho-Corasick automata, one for each slice of the documents
that hold them. Streaming the documents through finds every occurrence, and
only windows around those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import gather, mix, run_hashes, run_starts, slices, span_hashes, text_bytes, word_spans

#: Stands for a missing id.
NO_ID = -(1 << 63)


def _picked(hashes: np.ndarray, firsts: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Start of the phrase that each window names: the first one of least hash in it."""
    at, _ = run_starts(firsts, window)
    if not len(at):
        return at
    best, place = hashes[at], at.copy()
    for step in range(1, window - phrase + 1):
        other = hashes[at + step]
        less = other < best
        best[less], place[less] = other[less], at[less] + step
    return place


def _phrases(documents: DataFrame, window: int, phrase: int) -> DataFrame:
    """``phrase`` and ``doc_id`` for each named phrase; one that a document has more often comes twice.

    ``known`` is above 0 where the phrase recurs among the texts at hand. All
    but one of these rows have a 2: no other row needs to meet them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            starts, ends, firsts = word_spans(data, offsets)
            hashes = run_hashes(span_hashes(data, starts, ends), phrase)
            place = np.unique(_picked(hashes, firsts, window, phrase))
            doc, keys = np.searchsorted(firsts, place, "right") - 1, hashes[place]
            order = np.lexsort((keys, doc))
            doc, keys = doc[order], keys[order]
            third = np.zeros(len(keys), bool)
            third[2:] = (keys[2:] == keys[:-2]) & (doc[2:] == doc[:-2])
            doc, keys = doc[~third], keys[~third]
            _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            known = np.where(counts > 1, 2, 0).astype(np.int8)[inverse]
            known[first[counts > 1]] = 1
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(doc)), pa.array(known)], ["phrase", "doc_id", "known"])

    return documents.mapInArrow(run, "phrase long, doc_id long, known byte")


def _occurrences(text: str, automaton: ahocorasick.Automaton, phrase: int) -> np.ndarray:
    """First words of all phrases of the automaton in a text whose words stand between single spaces."""
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 0x20)
    return np.searchsorted(spaces, ends) - phrase


def _windows(documents: DataFrame, window: int, phrase: int) -> DataFrame:
    """Every window that names one of its document's recurring ``phrases``: ``key``, ``doc_id`` and ``start``.

    Where an equal window starts earlier among the texts at hand, ``start`` is
    stored as ``-1 - start`` and the key is one of its own, so a passage that very many documents
    have doesn't gather in one place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            starts, ends, firsts = word_spans(data, offsets)
            words = span_hashes(data, starts, ends)
            hashes = run_hashes(words, phrase)
            wanted = np.unique(batch.column(2).flatten().to_numpy().view(np.uint64))
            here = run_starts(firsts, phrase)[0]
            _, first = np.unique(hashes[here], return_index=True)
            first = here[first]
            spaced = b" ".join([b"", *[data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], b""]).decode()
            spaces = np.flatnonzero(np.frombuffer(spaced.encode("utf-32-le"), "<u4") == 0x20)
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for k in first[np.isin(hashes[first], wanted)].tolist():
                automaton.add_word(spaced[spaces[k] : spaces[k + phrase] + 1])
            if not len(automaton):
                continue
            automaton.make_automaton()
            hit = np.zeros(len(words), bool)
            for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                if b - a >= window:
                    hit[a + _occurrences(spaced[spaces[a] : spaces[b] + 1], automaton, phrase)] = True
            at = run_starts(firsts, window)[0][hit[_picked(hashes, firsts, window, phrase)]]
            doc = np.searchsorted(firsts, at, "right") - 1
            ids, start = batch.column(0).to_numpy()[doc], (at - firsts[doc]).astype(np.int32)
            keys = run_hashes(words, window)[at]
            if not ((ids[1:] > ids[:-1]) | ((ids[1:] == ids[:-1]) & (start[1:] >= start[:-1]))).all():
                order = np.lexsort((start, ids))
                ids, start, keys = ids[order], start[order], keys[order]
            _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            first = first[inverse]
            later = (ids != ids[first]) | (start != start[first])
            keys[later] = mix(keys[later] + mix(ids[later].view(np.uint64)) + start[later].astype(np.uint64))
            start[later] = -1 - start[later]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids), pa.array(start)], ["key", "doc_id", "start"])

    return documents.mapInArrow(run, "key long, doc_id long, start int")


def remove_repeats(documents: DataFrame, window: int = 20, phrase: int = 10) -> DataFrame:
    """Take out every word that lies in a window of ``window`` words which also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same
    one. Windows are judged on the input, so all but the first copy of a
    passage go.

    Args:
        documents: ``doc_id`` and ``text``; other columns are left out. A null
            text has no words. Rows without an id keep their text, and rows
            that share an id count as one document given twice.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the kept words
        with single spaces between them.
    """
    # An id that can't be null lets both joins below read the same shuffled documents.
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    phrases = _phrases(rows.where(F.col("doc_id") != NO_ID), window, phrase)
    apart = F.when(F.col("known") == 2, F.col("doc_id"))
    counted = phrases.withColumn("n", F.count("*").over(Window.partitionBy("phrase", apart)))
    recurring = counted.where("n > 1 OR known > 0").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    found = _windows(rows.join(recurring, "doc_id").select("doc_id", "text", "phrases"), window, phrase)
    place = F.when(F.col("start") >= 0, F.struct("doc_id", "start"))
    later = found.withColumn("first", F.min(place).over(Window.partitionBy("key"))).where((F.col("start") < 0) | (F.col("first") < place))
    covered = later.groupBy("doc_id").agg(F.collect_set(F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start"))).alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            starts, ends, firsts = word_spans(data, offsets)
            lists = batch.column(2).fill_null([])
            at = lists.flatten().to_numpy().astype(np.int64) + np.repeat(firsts[:-1], lists.value_lengths().to_numpy())
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + window, -1)
            kept = np.cumsum(depth[:-1]) == 0
            sums = np.concatenate([[0], np.cumsum(kept)])
            # Each kept word with the byte after it, which becomes a space.
            lengths = (ends - starts)[kept] + 1
            letters = gather(np.append(data, np.uint8(0x20)), starts[kept], lengths).copy()
            letters[np.cumsum(lengths) - 1] = 0x20
            borders = np.concatenate([[0], np.cumsum(lengths)])[sums[firsts]]
            raw = letters.tobytes()
            texts = [raw[a : max(a, b - 1)].decode() for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)]
            n_words = np.diff(firsts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n_words - np.diff(sums[firsts])), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    kept = rows.join(covered, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents what earlier ones have, and return a digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
