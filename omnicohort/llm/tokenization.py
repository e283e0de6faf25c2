"""Byte-pair encoding of documents to token ids and back, in batched merge rounds.

The words of many documents lie in one flat array of symbols. In each round every word finds
its lowest-ranked pair of neighbouring symbols, by binary search over the sorted keys of all
mergeable pairs, and merges it wherever it occurs in the word. Words without a mergeable pair
leave the array. The number of rounds is that of the longest chain of merges, not of words.

Null and empty texts have no ids and decode to an empty text. Special tokens written out in a
text become their ids. Repeated rows are encoded one by one; columns other than id and text
are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.tables import read_table
from omnicohort.llm.vocabulary import Vocabulary, byte_letters

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 600_000
SEPARATORS = re.compile("[\x1c-\x1f]")
NO_RANK = np.iinfo(np.int64).max


class PairMerger:
    """The merges of a vocabulary as sorted arrays, applied to many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        ids, suffix = vocabulary.ids, vocabulary.suffix
        self.size = max(ids.values()) + 1
        left, right, merged = (np.array([ids[t] for t in column]) for column in zip(*((a, b, a + b) for a, b in vocabulary.merges)))
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + suffix] for c in letters])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after another, and where each word's begin."""
        data, offsets = ft.flatten(pa.array(words, pa.string()))
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(offsets))
        at, rank = np.zeros(len(symbols), np.int64), np.full(len(symbols), NO_RANK)
        changed = np.ones(len(symbols), bool)
        done = []
        while len(symbols):
            self._look_up(symbols, word, np.flatnonzero(changed), at, rank)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(begins, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, begins), lengths)
            keep = best != NO_RANK
            done.append((word[~keep], symbols[~keep]))
            first = np.flatnonzero(_without_overlap((rank == best) & keep))
            symbols[first] = self.merged[at[first]]
            changed[:] = False
            changed[first] = changed[np.maximum(first - 1, 0)] = True
            keep[first + 1] = False
            symbols, word, at, rank, changed = (x[keep] for x in (symbols, word, at, rank, changed))
            # The pair before a merged one now ends in the merged symbol, whatever lay between.
            changed[:-1] |= changed[1:]
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, where: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
        """Finds the pairs that begin at ``where`` among the merges, and notes their place and rank."""
        after = np.minimum(where + 1, len(symbols) - 1)
        pair = symbols[where] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        known = (self.keys[found] == pair) & (word[where] == word[after]) & (after > where)
        at[where], rank[where] = found, np.where(known, self.ranks[found], NO_RANK)


def _without_overlap(chosen: np.ndarray) -> np.ndarray:
    """Drops every second position of each run: in ``aaa`` the pairs overlap, and the left one is merged."""
    if not (chosen[1:] & chosen[:-1]).any():
        return chosen
    at = np.arange(len(chosen))
    begins = chosen & ~np.append(False, chosen[:-1])
    return chosen & ((at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0)


class Codec:
    """Encodes texts through the ids of their distinct words, and decodes ids."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.merger = PairMerger(self.vocabulary)
        tokens = {i: t for t, i in (self.vocabulary.ids | self.vocabulary.special).items()}
        self.tokens = np.array([tokens.get(i) for i in range(max(tokens) + 1)], object)
        self._special = {t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.special.items()}
        self._known = dict(self._special)

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        split = [self.vocabulary.segments(text) if text else [] for text in texts]
        split = [[(special, [part] if special else self._words(part)) for special, part in segments] for segments in split]
        if len(self._known) > REMEMBERED:
            self._known = dict(self._special)
        known = self._known
        fresh = list({w for segments in split for _, words in segments for w in words if w not in known})
        pre_tokens = [self.vocabulary.pre_tokens(w) for w in fresh]
        ids, first = self.merger.encode([t for tokens in pre_tokens for t in tokens])
        data, ends = ids.astype("<u4").tobytes(), (first[np.cumsum([0, *map(len, pre_tokens)])] * 4).tolist()
        known.update(zip(fresh, (data[a:b] for a, b in zip(ends[:-1], ends[1:]))))
        return [np.frombuffer(b"".join([known[w] for _, words in segments for w in words]), "<u4") for segments in split]

    def _words(self, text: str) -> list[str]:
        # No pre-token holds white space. str.split also splits at separators that are none here.
        return [text] if SEPARATORS.search(text) else text.split()

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with spaces between, as the vocabulary has no decoder of its own."""
        return " ".join(self.tokens[ids].tolist())


_codec = functools.lru_cache(maxsize=1)(Codec)


def _encode(batches, path: str):
    codec = _codec(path)
    for batch in ft.chunks(batches):
        ids = codec.encode_batch(batch.column(1).to_pylist())
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
        values = np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))], names=["id", "token_ids"]
        )


def _decode(batches, path: str):
    codec = _codec(path)
    for batch in batches:
        values = [codec.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.string())], names=["id", "text"])


def _digests(batches, path: str):
    codec = _codec(path)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for batch in ft.chunks(batches):
        ids = codec.encode_batch(batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([sha(x.tobytes()) for x in ids]),
                pa.array([sha(codec.decode(x).encode("utf-8")) for x in ids]),
            ],
            names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def _mapped(docs: DataFrame, function, path: str, id_col: str, value: Column, columns: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()
    result = docs.select(F.col(id_col), value).mapInArrow(functools.partial(function, path=path), f"id {kind}, {columns}")
    return result.withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``token_ids``."""
    return _mapped(docs, _encode, tokenizer_path, id_col, F.col(text_col).cast("string"), "token_ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row per row of ``encoded``: its id and the decoded ``text``; null ids stay null."""
    return _mapped(encoded, _decode, tokenizer_path, id_col, F.col(ids_col).cast("array<int>"), "text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes each text: the number of ids and digests of the ids and of the decoded text."""
    return _mapped(
        docs, _digests, tokenizer_path, id_col, F.col(text_col).cast("string"), "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The path of the lower-case word vocabulary in a folder of tokenizers."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes all documents."""
    return round_trip_digests(read_table(spark, source_dir, "documents"), word_vocabulary(tokenizer_dir))
