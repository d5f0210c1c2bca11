"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

Exact merging looks at every pair of a word again after each merge. Most words
don't need it: greedy longest matching proposes their tokens, and a proposal is
right exactly when every token merges into itself and no merge would have
crossed a border between neighbours. That test runs on all borders at once;
only words that fail it are merged step by step.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tillstar.llm.arrays import slices, text_bytes, word_spans
from tillstar.llm.memo import Memo

#: How the vocabulary splits normalised text into words that are encoded on their own.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

_NEVER = 1 << 40


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes words by the merges of a tokenizer definition (JSON text) whose tokens mark word ends."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = dict(model["vocab"])
        self.added = [x["content"] for x in parsed["added_tokens"]]
        self.library = Tokenizer.from_str(definition)
        self.size = max([*self.vocab.values(), *(x["id"] for x in parsed["added_tokens"])]) + 1
        self.longest = max(map(len, self.vocab))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left = np.array([self.vocab[a] for a, _ in merges], np.int64)
        right = np.array([self.vocab[b] for _, b in merges], np.int64)
        made = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        self.rank = np.full(self.size, -1, np.int64)
        self.rank[made] = np.arange(len(merges))
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.left[made], self.right[made] = left, right
        keys = left * self.size + right
        order = np.argsort(keys)
        self._pairs, self._ranks = keys[order], order
        self._merge = dict(zip(keys.tolist(), zip(range(len(merges)), made.tolist(), strict=True), strict=True))
        self.letters = _byte_letters()
        inner = self._compatible(left, right, np.arange(len(merges)))
        self.stable = np.ones(self.size, bool)
        for a, b, token, fits in zip(left.tolist(), right.tolist(), made.tolist(), inner.tolist(), strict=True):
            self.stable[token] = fits and self.stable[a] and self.stable[b]

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._ranks[at], _NEVER)

    def _compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether no merge of a rank below ``before`` would cross the border between tokens ``a`` and ``b``.

        Undoes the latest merge on either side again and again, and asks each
        time whether the two parts at the border would have merged before their
        own partners did. Equal ranks merge from left to right.
        """
        fits = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        until_a = np.broadcast_to(np.asarray(before), a.shape).copy()
        until_b = until_a - 1
        while len(open_):
            ranks = self._pair_ranks(a, b)
            crossed = (ranks < until_a) & (ranks <= until_b)
            fits[open_[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~crossed & ((rank_a >= 0) | (rank_b >= 0))
            undo_a = rank_a > rank_b
            until_a, until_b = np.where(undo_a, rank_a, until_a)[go], np.where(undo_a, until_b, rank_b)[go]
            a, b, open_ = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], open_[go]
        return fits

    def _propose(self, word: str) -> list[int]:
        """Greedy longest matches from the left."""
        vocab, end, size, at, out = self.vocab, self.end, len(word), 0, []
        while at < size:
            token = vocab.get(word[at:] + end) if size - at <= self.longest else None
            if token is not None:
                out.append(token)
                break
            stop = min(size - 1, at + self.longest)
            while stop > at and (token := vocab.get(word[at:stop])) is None:
                stop -= 1
            if token is None:
                raise ValueError(f"the vocabulary lacks the letter {word[at]!r}")
            out.append(token)
            at = stop
        return out

    def merge_exactly(self, word: str) -> list[int]:
        """Merge the best-ranked neighbours, leftmost first, until none merges."""
        tokens = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        find, size = self._merge.get, self.size

        def candidate(i: int, j: int) -> tuple[int, int, int, int, int] | None:
            found = find(tokens[i] * size + tokens[j])
            return found and (found[0], i, tokens[i], tokens[j], found[1])

        heap = [x for i in range(len(tokens) - 1) if (x := candidate(i, i + 1))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
                if x := candidate(i, after[j]):
                    heapq.heappush(heap, x)
            if before[i] >= 0 and (x := candidate(before[i], i)):
                heapq.heappush(heap, x)
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Tokens of words that are written in the vocabulary's byte letters."""
        out = [self._propose(w) for w in words]
        lengths = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((t for tokens in out for t in tokens), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(out)), lengths)
        wrong = np.zeros(len(out), bool)
        wrong[owner[~self.stable[flat]]] = True
        border = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, inverse = np.unique(flat[border] * self.size + flat[border + 1], return_inverse=True)
        fits = self._compatible(pairs // self.size, pairs % self.size)
        wrong[owner[border[~fits[inverse]]]] = True
        for k in np.flatnonzero(wrong).tolist():
            out[k] = self.merge_exactly(words[k])
        return out

    def encode_spans(self, spans: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of runs of text without white space, one after another, and each run's number of tokens."""
        text = b"\n".join(spans).decode()
        lines = normalizers.Lowercase().normalize_str(normalizers.NFC().normalize_str(text)).split("\n")
        parts = [WORDS.findall(line) for line in lines]
        distinct = dict.fromkeys(w for words in parts for w in words)
        coded = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in distinct]
        tokens = dict(zip(distinct, self.encode_words(coded), strict=True))
        rows = [[t for w in words for t in tokens[w]] for words in parts]
        if any(x in text for x in self.added):
            for k, span in enumerate(spans):
                if any(x in (own := span.decode()) for x in self.added):
                    rows[k] = self.library.encode(own, add_special_tokens=False).ids
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.fromiter((t for row in rows for t in row), np.int32, int(lengths.sum())), lengths

    @functools.cached_property
    def memo(self) -> Memo:
        """Tokens of the runs seen so far in this process."""
        return Memo(self.encode_spans)

    @functools.cached_property
    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's text followed by a space: all bytes, starts and lengths."""
        texts = [((self.library.id_to_token(k) or "") + " ").encode() for k in range(self.size)]
        lengths = np.array([len(x) for x in texts], np.int64)
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens one after another, and each text's number of tokens."""
        data, offsets = text_bytes(texts)
        starts, ends, firsts = word_spans(data, offsets)
        tokens, lengths = self.memo.rows(data, starts, ends)
        return tokens, np.diff(np.concatenate([[0], np.cumsum(lengths)])[firsts])

    def decode(self, tokens: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of tokens: their pieces joined by spaces."""
        letters, starts, lengths = self.pieces
        out, ends = [], np.cumsum(counts)
        for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
            own = tokens[end - count : end]
            index = np.repeat(starts[own] - (np.cumsum(lengths[own]) - lengths[own]), lengths[own])
            index += np.arange(len(index))
            out.append(letters[index][:-1].tobytes().decode())
        return out


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a definition, made once per process."""
    return WordEncoder(definition)


def encode_texts(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = True) -> DataFrame:
    """Token ids of every text and, if asked for, the text decoded from them.

    Args:
        documents: Rows with an id and a text; other columns are left out.
        definition: JSON text of the tokenizer.

    Returns:
        The id column, ``ids`` array<int> and ``decoded`` string. A null or
        empty text has no tokens and decodes to an empty text. Ids may be null
        or repeat; each row is encoded on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in slices(batches, "text"):
            tokens, counts = encoder.encode(batch.column(1))
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(tokens, pa.int32()))
            texts = encoder.decode(tokens, counts) if decode else [None] * len(counts)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded text."""
    coded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_definition("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
