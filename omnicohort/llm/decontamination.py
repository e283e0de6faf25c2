"""Benchmark decontamination: documents that hold a benchmark item, found by BM25 search.

The benchmark is a small inverted index: for every term the items that hold it, each with its
BM25 weight as a part of the item's whole weight, so a passage that quotes an item in full
scores 1. Items of similar length share a block, and the index keeps each term's largest
weight per block. Every document is cut into overlapping passages at least twice as long as
the longest item, and every passage is a query, as in block-max WAND: the block maxima of its
terms bound the score of any item in a block, and only blocks whose bound reaches the
threshold have their postings scored. All items above the threshold are candidates, and stay
if the passage holds enough of the word 5-grams of question and answer.

The index is broadcast in parts of at most ``INDEX_BYTES`` of item text, so a larger benchmark
takes more passes over the documents, never more memory. Words are lower-cased in ASCII. Null,
empty and blank texts and items match nothing. Repeated rows are searched one by one. Items
shorter than five words are compared as one sequence.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.tables import read_table

K1, B = 1.2, 0.75
#: Part of an item's BM25 weight that a passage must hold to be a candidate.
MIN_SCORE = 0.6
#: Part of an item's word 5-grams, over question and answer, that confirms a candidate.
MIN_OVERLAP = 0.75
GRAM_WORDS = 5
BLOCK_ITEMS = 8
INDEX_BYTES = 64 << 20


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges, and which range each is from."""
    lengths = ends - starts
    source = np.repeat(np.arange(len(starts)), lengths)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else lengths
    return np.arange(len(source)) - first[source] + starts[source], source


class ItemIndex:
    """Inverted index of benchmark items with block maxima."""

    def __init__(self, ids: list, questions: list[str | None], answers: list[str | None]):
        texts = pa.array([f"{q or ''} {a or ''}" for q, a in zip(questions, answers)], pa.string())
        data, offsets = ft.flatten(texts)
        words, first = ft.words(ft.LOWER[data], offsets)
        length = np.diff(first)
        order = np.argsort(length, kind="stable")
        order = order[length[order] > 0]
        self.ids = [ids[i] for i in order]
        self.longest = int(length.max(initial=1))
        self.parts = [_parts(column, order) for column in (questions, answers)]

        item = np.repeat(np.arange(len(order)), length[order])
        word = np.concatenate([words[:0], *(words[first[i] : first[i + 1]] for i in order)])
        self.terms, term = np.unique(word, return_inverse=True)
        posting, times = np.unique(term.astype(np.int64) * max(len(order), 1) + item, return_counts=True)
        term, item = np.divmod(posting, max(len(order), 1))
        frequency = np.bincount(term, minlength=len(self.terms))[term]
        idf = np.log1p((len(order) - frequency + 0.5) / (frequency + 0.5))
        relative = length[order][item] / max(length[order].mean(), 1) if len(order) else times
        weight = idf * times * (K1 + 1) / (times + K1 * (1 - B + B * relative))
        self.items, self.weights = item, weight / np.bincount(item, weight, minlength=len(order))[item]
        self.posting_of = np.searchsorted(term, np.arange(len(self.terms) + 1))

        block = item // BLOCK_ITEMS
        begins = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])))) if len(item) else item
        self.n_blocks = int(block.max(initial=-1)) + 1
        self.blocks = block[begins]
        self.maxima = np.maximum.reduceat(self.weights, begins) if len(item) else self.weights
        self.block_of = np.searchsorted(term[begins], np.arange(len(self.terms) + 1))

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start word, item and score of each passage and item above the threshold."""
        none = np.zeros(0, np.int64)
        if not len(words) or not self.n_blocks:
            return none, none, np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        text = np.searchsorted(first, known, "right") - 1
        # Strides begin anew with each text; a passage is a stride and the one after it.
        strides = -(-np.diff(first) // self.longest)
        base = np.concatenate(([0], np.cumsum(strides)))
        stride = base[text] + (known - first[text]) // self.longest
        earlier = stride > base[text]
        passage = np.concatenate((stride, stride[earlier] - 1))
        query = np.sort(passage * len(self.terms) + np.concatenate((at[known], at[known][earlier])))
        query = query[np.concatenate(([True], query[1:] != query[:-1]))[: len(query)]]
        passage, term = np.divmod(query, len(self.terms))

        entry, source = _ranges(self.block_of[term], self.block_of[term + 1])
        bound = np.bincount(passage[source] * self.n_blocks + self.blocks[entry], self.maxima[entry], minlength=base[-1] * self.n_blocks)
        # Scores lie in one slot per item of each block that is still open.
        alive = np.flatnonzero(bound >= MIN_SCORE)
        slot = np.full(len(bound), -1)
        slot[alive] = np.arange(len(alive)) * BLOCK_ITEMS
        some = (slot.reshape(-1, self.n_blocks) >= 0).any(1)[passage]
        passage, term = passage[some], term[some]
        entry, source = _ranges(self.posting_of[term], self.posting_of[term + 1])
        block, within = np.divmod(self.items[entry], BLOCK_ITEMS)
        place = slot[passage[source] * self.n_blocks + block]
        scored = place >= 0
        scores = np.bincount((place + within)[scored], self.weights[entry[scored]], minlength=len(alive) * BLOCK_ITEMS)
        best = np.flatnonzero(scores >= MIN_SCORE)
        passage, block = np.divmod(alive[best // BLOCK_ITEMS], self.n_blocks)
        item, score = block * BLOCK_ITEMS + best % BLOCK_ITEMS, scores[best]
        text = np.searchsorted(base, passage, "right") - 1
        return first[text] + (passage - base[text]) * self.longest, item, score


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(ft.windows(words, np.array([0, len(words)]), size)[0]) if size else words[:0]


def _parts(column: list[str | None], order: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The size and the hashes of the word n-grams of one part of each item."""
    data, offsets = ft.flatten(pa.array([column[i] for i in order], pa.string()))
    words, first = ft.words(ft.LOWER[data], offsets)
    sizes = np.minimum(np.diff(first), GRAM_WORDS).tolist()
    return [(n, _grams(words[a:b], n)) for n, a, b in zip(sizes, first[:-1], first[1:])]


def _verify(index: ItemIndex, item: int, passage: np.ndarray) -> tuple[float | None, float | None] | None:
    """The overlap of question and answer with a passage, if both together reach the threshold."""
    found, sizes = [], []
    for part in index.parts:
        size, grams = part[item]
        found.append(int(np.isin(grams, _grams(passage, size)).sum()))
        sizes.append(len(grams))
    if sum(found) < MIN_OVERLAP * sum(sizes):
        return None
    return tuple(f / n if n else None for f, n in zip(found, sizes))


def _search(batches, shared):
    index = shared.value
    for batch in ft.chunks(batches):
        data, offsets = ft.flatten(batch.column(1))
        words, first = ft.words(ft.LOWER[data], offsets)
        rows = []
        for start, item, score in zip(*(x.tolist() for x in index.search(words, first))):
            text = int(np.searchsorted(first, start, "right")) - 1
            overlap = _verify(index, item, words[start : min(start + 2 * index.longest, first[text + 1])])
            if overlap:
                rows.append((text, index.ids[item], score, *overlap))
        if rows:
            text, item, *shares = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(item), *(pa.array(x, pa.float64()) for x in shares)],
                names=["id", "item_id", "score", "question_overlap", "answer_overlap"],
            )


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "question",
    answer_col: str = "answer",
) -> DataFrame:
    """One row per document and benchmark item that it holds: both ids, the best passage's
    ``score`` and the parts of the question's and answer's word n-grams found there."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).alias("item"), *(F.col(c).cast("string").alias(n) for c, n in ((question_col, "q"), (answer_col, "a"))))
    size = F.octet_length(F.concat(F.coalesce("q", F.lit("")), F.coalesce("a", F.lit(""))))
    parts = max(1, -(-(items.agg(F.sum(size)).first()[0] or 0) // INDEX_BYTES))
    kinds = [f.schema[c].dataType.simpleString() for f, c in ((texts, "id"), (items, "item"))]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("q", "a"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item"] for r in rows], [r["q"] for r in rows], [r["a"] for r in rows]))
        here = texts.mapInArrow(functools.partial(_search, shared=index), schema)
        found = here if found is None else found.unionByName(here)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy(F.col("id").alias(id_col), F.col("item_id").alias(item_col)).agg(best).select(id_col, item_col, "best.*")


def question_and_answer(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Splits items that are one text: the last sentence is the answer, all before it the question."""
    last = r"(?s)^(.*[.?!])\s+(\S.*)$"
    text = F.col(text_col)
    split = text.rlike(last)
    return items.withColumns(
        {
            "question": F.when(split, F.regexp_extract(text, last, 1)).otherwise(text),
            "answer": F.when(split, F.regexp_extract(text, last, 2)),
        }
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the items."""
    items = question_and_answer(read_table(spark, source_dir, "benchmark"))
    return benchmark_matches(read_table(spark, source_dir, "documents"), items)
