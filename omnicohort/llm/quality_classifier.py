"""Quality score of documents: a regularised quadratic discriminant on text statistics.

Each document becomes a short vector of transformed statistics of its text: length, word
lengths, shares of character classes and of repeated words and lines. Spark computes means and
covariances of both label classes over the labelled rows. Each covariance is shrunk towards its
diagonal and towards the pooled one, so a class with few or uniform rows stays invertible. The
score compares the two normal log densities, whose Mahalanobis distances come from Cholesky
factors computed once, and maps the difference to 0..1.

Null and empty texts have the statistics of an empty text and get a score like any other.
Labels, language, source and id are no inputs of a score. Repeated rows are scored one by one.
Columns other than those named are ignored. Training needs labelled rows of both
classes; an empty table needs none and gives no rows.
"""

from __future__ import annotations

import dataclasses
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.tables import materialise, read_table

UPPER = ft.byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = ft.byte_class("0123456789")
SENTENCE = ft.byte_class(".,;:?")
SYMBOL = ft.byte_class("!\"#$%&'()*+-/<=>@[\\]^_`{|}~")
FEATURES = ("length", "word_length", "upper", "digits", "sentence", "symbols", "lines", "distinct", "adjacent")
#: Parts of the pooled covariance and of the bare diagonal in each class covariance.
POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.05
#: Log density differences are divided by this before the logistic function: the statistics
#: depend on one another, which makes raw normal densities overconfident.
TEMPERATURE = 4.0
ACCEPT = 0.7


def statistics(column: pa.Array) -> np.ndarray:
    """The transformed statistics of each text, a row per text in the order of ``FEATURES``."""
    data, offsets = ft.flatten(column)
    words, first = ft.words(data, offsets)
    n_bytes, n_words = np.diff(offsets), np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1))
    # Texts follow one another, so sorting each text's words keeps every text in its place.
    ordered = np.concatenate([words[:0], *(np.sort(words[a:b]) for a, b in zip(first[:-1], first[1:]))])
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (ordered[1:] == ordered[:-1]) & (text[1:] == text[:-1])
    adjacent = np.zeros(len(words), bool)
    adjacent[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    inked = ft.per_text(~ft.IS_SPACE[data], offsets)
    return np.stack(
        [
            np.log1p(n_words),
            np.log((inked + 1) / (n_words + 1)),
            share(ft.per_text(UPPER[data], offsets), inked),
            share(ft.per_text(DIGIT[data], offsets), inked),
            share(ft.per_text(SENTENCE[data], offsets), n_words),
            share(ft.per_text(SYMBOL[data], offsets), n_words),
            share(ft.per_text(ft.IS_NEWLINE[data], offsets), n_bytes),
            share(ft.per_text(repeated, first), n_words),
            share(ft.per_text(adjacent, first), n_words),
        ],
        axis=1,
    )


def _describe(batches):
    for batch in ft.chunks(batches):
        values = statistics(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v) for v in values.T)], names=["id", *FEATURES])


@dataclasses.dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors of both classes, and the log prior odds of class 1."""

    means: np.ndarray
    whiten: np.ndarray
    log_volume: np.ndarray
    prior: float

    @classmethod
    def trained(cls, described: DataFrame, label_col: str) -> Discriminant:
        """Fits both classes from sums that Spark computes over all labelled rows."""
        pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
        moments = described.groupBy(label_col).agg(
            F.count("*").alias("n"),
            *(F.avg(f).alias(f"mean{i}") for i, f in enumerate(FEATURES)),
            *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov{i}_{j}") for i, j in pairs),
        )
        found = {int(r[label_col]): r for r in moments.where(F.col(label_col).isin(0, 1)).collect()}
        if len(found) < 2:
            raise ValueError("training needs labelled rows of both classes")
        counts = np.array([found[k]["n"] for k in (0, 1)], float)
        means = np.array([[found[k][f"mean{i}"] for i in range(len(FEATURES))] for k in (0, 1)])
        covariances = np.zeros((2, len(FEATURES), len(FEATURES)))
        for k in (0, 1):
            for i, j in pairs:
                covariances[k, i, j] = covariances[k, j, i] = found[k][f"cov{i}_{j}"]
        pooled = np.tensordot(counts / counts.sum(), covariances, 1)
        shrunk = [_shrink(c, pooled) for c in covariances]
        factors = [np.linalg.cholesky(c) for c in shrunk]
        volume = np.array([np.log(np.diag(f)).sum() for f in factors])
        return cls(means, np.array([np.linalg.inv(f) for f in factors]), volume, float(np.log(counts[1] / counts[0])))

    def scores(self, values: np.ndarray) -> np.ndarray:
        distance = [(((values - m) @ w.T) ** 2).sum(1) for m, w in zip(self.means, self.whiten)]
        difference = (distance[0] - distance[1]) / 2 + self.log_volume[0] - self.log_volume[1] + self.prior
        return 1 / (1 + np.exp(-np.clip(difference / TEMPERATURE, -500, 500)))


def _shrink(covariance: np.ndarray, pooled: np.ndarray) -> np.ndarray:
    mixed = (1 - POOLED_SHARE) * covariance + POOLED_SHARE * pooled
    floor = 1e-6 + 1e-3 * np.diag(pooled)
    return (1 - DIAGONAL_SHARE) * mixed + np.diag(DIAGONAL_SHARE * np.diag(mixed) + floor)


def _score(batches, model: Discriminant):
    for batch in batches:
        values = np.stack([batch.column(k).to_numpy() for k in range(2, 2 + len(FEATURES))], axis=1)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(model.scores(values))], names=["id", "held_out", "score"])


def quality_scores(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0..1, high for label 1) and ``predicted``.

    ``held_out`` is a condition on the id column; rows for which it holds are never trained on.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    described = materialise(
        docs.select(F.col(id_col), F.col(text_col).cast("string"))
        .mapInArrow(_describe, f"id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))
        .withColumnRenamed("id", id_col)
        .withColumn("held_out", F.coalesce(held_out, F.lit(False))),
        "quality-classifier",
    )
    if described.isEmpty():
        # Nothing to score, and nothing to train on.
        return described.selectExpr(id_col, "held_out", "double(null) as score", "int(null) as predicted")
    labelled = labels.select(id_col, F.col(label_col).cast("int").alias("label")).where("label is not null")
    model = Discriminant.trained(described.where("not held_out").join(labelled, id_col), "label")
    return (
        described.select(id_col, "held_out", *FEATURES)
        .mapInArrow(functools.partial(_score, model=model), f"id {kind}, held_out boolean, score double")
        .select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
    )


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all documents; a quarter of the ids, chosen by checksum, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return quality_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), held_out)
