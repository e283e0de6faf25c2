"""Token counts of documents without their token ids.

A byte-pair tokenizer never merges across pre-tokens, and a few pre-tokens make up most of a
text. So every distinct pre-token has its pieces counted once, each document is a table of
pre-token frequencies, and the count is the sum over the join of both. The join happens in the
task that reads the document: frequencies of all documents are larger than the texts, and
moving them would cost more than counting a rare pre-token again in another task.

Null and empty texts have no tokens. Special tokens written out in a text count as one.
Repeated rows are counted one by one; columns other than id and text are ignored.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.tables import read_table
from omnicohort.llm.vocabulary import Vocabulary, byte_letters, settled

CONTEXT_TOKENS = 512
#: White space before a space, which a pre-token may hold together.
SPACES = re.compile(r"\s ")
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces of a text through the counts of its distinct pre-tokens."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        if self.vocabulary.suffix:
            raise ValueError("counting supports vocabularies without a word-end suffix")
        value = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        ranks = {bytes([b]): b for b in range(256)}
        for left, right in self.vocabulary.merges:
            ranks.setdefault(b"".join(value[c] for c in left + right), len(ranks))
        pieces = functools.partial(tiktoken.Encoding, mergeable_ranks=ranks, special_tokens={})
        self._split = pieces("pre-tokens", pat_str=self.vocabulary.pattern).encode_ordinary
        self._whole = pieces("pieces", pat_str=r"[\s\S]+").encode_ordinary
        self._pieces: dict[str, int] = {}

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        if len(self._pieces) > REMEMBERED:
            self._pieces.clear()
        return sum(1 if special else self._count(part) for special, part in self.vocabulary.segments(text))

    def _count(self, text: str) -> int:
        if SPACES.search(text):
            return self._count_pieces(text)
        # A single space begins a pre-token, so words can be looked up with the space before them.
        first, *words = text.split(" ")
        total = self._count_pieces(first)
        pieces = self._pieces
        for word, times in Counter(words).items():
            n = pieces.get(word)
            if n is None:
                n = pieces[word] = self._count_pieces(" " + word)
            total += n * times
        return total

    def _count_pieces(self, text: str) -> int:
        if settled(text):
            return len(self._split(text))
        return sum(len(self._whole(token)) for token in self.vocabulary.pre_tokens(text))


_counter = functools.lru_cache(maxsize=1)(PieceCounter)


def _count(batches, path: str):
    counter = _counter(path)
    for batch in ft.chunks(batches):
        _, offsets = ft.flatten(batch.column(1))
        counts = [counter.count(text) if text else 0 for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"]
        )


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed the context."""
    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        functools.partial(_count, path=tokenizer_path), f"id {kind}, n_bytes long, n_tokens long"
    )
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
