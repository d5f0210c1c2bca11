"""Score texts with an n-gram model of the corpus they come from.

Neither the model nor the texts fit one machine. Texts are coded in chunks;
each chunk asks every shard of the model once for the n-grams that it holds,
and sends along how often its own training texts have them. A shard adds these
counts up, builds its part of the trie and answers. So one exchange both trains
and queries the model, and no key is hot: a chunk names an n-gram once, and
n-grams are dealt by their whole hash, not by their context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import lower_ascii, mix, slices, span_hashes, text_bytes, word_spans
from tillstar.llm.ngram_trie import LEVELS, TrieShard
from tillstar.llm.scratch import written

_U64 = np.uint64

#: Stands for the end of a text, and for what comes before its first word.
END = _U64(0xE0F)
#: Tokens of a chunk, unless a single slice of texts has more.
CHUNK_TOKENS = 2_000_000
#: Tokens scored at a time, unless a single text has more.
SCORED_TOKENS = 1 << 18
#: How many occurrences the estimate from single words counts for, next to those of a context.
WEIGHT = 200.0

CHUNK = "chunk long, doc_ids binary, training binary, lengths binary, words binary, tokens binary"


def _chunks(documents: DataFrame) -> DataFrame:
    """Texts as numbers into a chunk's own sorted list of word hashes; each text ends with ``END``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> pa.RecordBatch:
            doc_ids, training, lengths, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            words, index = np.unique(tokens, return_inverse=True)
            columns = [x.tobytes() for x in (doc_ids, training, lengths, words, index.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array([chunk]), *[pa.array([x], pa.binary()) for x in columns]], ["chunk", "doc_ids", "training", "lengths", "words", "tokens"])

        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            data = lower_ascii(data)
            starts, ends, firsts = word_spans(data, offsets)
            tokens = np.insert(span_hashes(data, starts, ends), firsts[1:], END)
            held.append((batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False), np.diff(firsts) + 1, tokens))
            size += len(tokens)
            if size >= CHUNK_TOKENS:
                yield flush()
                chunk, held, size = chunk + 1, [], 0
        if held:
            yield flush()

    return documents.mapInArrow(run, CHUNK)


class Chunk:
    """A chunk's texts and the n-grams that it asks for."""

    def __init__(self, row: dict, shards: int):
        self.doc_ids, self.training = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["training"], bool)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        words, tokens = np.frombuffer(row["words"], _U64), np.frombuffer(row["tokens"], np.uint32)
        before = np.concatenate([np.searchsorted(words, [END]).astype(np.uint32), tokens[:-1]])
        pairs, pair = np.unique(before * np.int64(len(words)) + tokens, return_inverse=True)
        self.pair = pair.astype(np.uint32)
        del pair
        learned = np.repeat(self.training, self.lengths)
        self.before, self.token = before, tokens
        left, right = words[pairs // len(words)], words[pairs % len(words)]
        self.asked = {
            1: (words, np.bincount(tokens[learned], minlength=len(words)), words % _U64(shards)),
            2: ((left >> _U64(32) << _U64(32)) | (right >> _U64(32)), np.bincount(self.pair[learned], minlength=len(pairs)), mix(left * _U64(3) + right) % _U64(shards)),
        }

    def requests(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Order, shard, keys and own training counts."""
        for order, (keys, counts, shard) in self.asked.items():
            by_shard = np.argsort(shard, kind="stable")
            borders = np.flatnonzero(np.diff(shard[by_shard])) + 1
            for own in np.split(by_shard, borders):
                yield order, int(shard[own[0]]), keys[own], counts[own]

    def answers(self, order: int, parts: list[tuple[int, bytes]]) -> np.ndarray:
        """What the shards said, in the order of the keys."""
        kind = np.int64 if order == 1 else np.uint8
        said = np.concatenate([np.frombuffer(x, kind) for _, x in sorted(parts)])
        out = np.empty(len(said), kind)
        out[np.argsort(self.asked[order][2], kind="stable")] = said
        return out


def _answers(chunks: DataFrame, shards: int) -> DataFrame:
    """Each shard's answers to each chunk; rows of chunk -1 hold a shard's tokens, distinct words and words seen once."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = [{"chunk": row["chunk"], "level": n, "shard": s, "keys": k.tobytes(), "counts": c.astype(np.uint32).tobytes()} for n, s, k, c in Chunk(row, shards).requests()]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("level", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def answer(table: pa.Table) -> pa.Table:
        level, shard = table["level"][0].as_py(), table["shard"][0].as_py()
        asked = [np.frombuffer(x.as_buffer(), _U64) for x in table["keys"]]
        keys, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]]), len(keys)).astype(np.int64)
        ends = np.cumsum([len(x) for x in asked])
        chunks, said = table["chunk"].to_pylist(), []
        if level == 1:
            all_ = counts[inverse]
            said = [all_[e - len(x) : e].tobytes() for e, x in zip(ends, asked, strict=True)]
            chunks.append(-1)
            said.append(np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum()]).tobytes())
        else:
            trie = TrieShard(keys[counts > 0], counts[counts > 0])
            said = [trie.codes_of(x).tobytes() for x in asked]
        return pa.table({"chunk": pa.array(chunks, pa.int64()), "level": pa.array([level] * len(said), pa.int32()), "shard": pa.array([shard] * len(said), pa.int32()), "answer": pa.array(said, pa.binary())})

    requests = chunks.mapInArrow(ask, "chunk long, level int, shard int, keys binary, counts binary")
    return requests.groupBy("level", "shard").applyInArrow(answer, "chunk long, level int, shard int, answer binary")


def score_texts(documents: DataFrame, training: str = "training") -> DataFrame:
    """Log10 probabilities of texts under a model of words and of pairs of words.

    Words are runs without white space, with A-Z in lower case; each text ends
    with one more token. A word that no training text has counts as the one
    unknown word, whose probability is the share of training tokens that occur
    once (Good and Turing's estimate). A pair's probability is its share of
    its first word's occurrences, smoothed by ``WEIGHT`` times the second
    word's own probability.

    Args:
        documents: ``doc_id``, ``text`` and a boolean column that says which
            rows to learn from; others are left out. A null text is empty, and
            rows may share an id or have none, which is returned as it is.

    Returns:
        ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``,
        ``base_score`` (from smoothed counts of single words alone) and ``score``.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    chunks = written(_chunks(rows))
    # A shard gets as many n-grams as a chunk has tokens, or fewer.
    shards = max(1, chunks.count())
    answers = written(_answers(chunks, shards))
    stats = [np.frombuffer(r.answer, np.int64) for r in answers.where("chunk = -1").select("answer").toLocalIterator()]
    total, known, once = (int(x) for x in np.sum([[0, 0, 0], *stats], axis=0))

    def score(chunk_rows: pa.Table, said: pa.Table) -> pa.Table:
        chunk = Chunk(chunk_rows.to_pylist()[0], shards)
        parts: dict[int, list[tuple[int, bytes]]] = {1: [], 2: []}
        for row in said.to_pylist():
            parts[row["level"]].append((row["shard"], row["answer"]))
        counts, codes = chunk.answers(1, parts[1]), chunk.answers(2, parts[2])
        base = np.log10((counts + 0.5) / (total + 0.5 * (known + 1)))
        new = (once + 0.5) / (total + 1)
        alone = np.where(counts > 0, (1 - new) * counts / max(total, 1), new)
        ends = np.cumsum(chunk.lengths)
        sums, text = (np.zeros(len(ends), np.int64), np.zeros(len(ends)), np.zeros(len(ends))), 0
        while text < len(ends):  # some texts at a time, as each token takes several numbers
            start = ends[text] - chunk.lengths[text]
            stop = max(text + 1, int(np.searchsorted(ends, start + SCORED_TOKENS, "right")))
            part, firsts = slice(start, ends[stop - 1]), ends[text:stop] - chunk.lengths[text:stop] - start
            token = chunk.token[part]
            own = (LEVELS[codes[chunk.pair[part]]] + WEIGHT * alone[token]) / (counts[chunk.before[part]] + WEIGHT)
            for out, values in zip(sums, ((counts > 0)[token].astype(np.int64), base[token], np.log10(own)), strict=True):
                out[text:stop] = np.add.reduceat(values, firsts)
            text = stop
        names = ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([pa.array(x) for x in (chunk.doc_ids, chunk.training, chunk.lengths, sums[0], np.full(len(ends), total), sums[1], sums[2])], names)

    schema = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = chunks.groupBy("chunk").cogroup(answers.where("chunk >= 0").groupBy("chunk")).applyInArrow(score, schema)
    return scored.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet").withColumn("training", fold != 1))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
