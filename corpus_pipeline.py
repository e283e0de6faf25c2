"""Turns crawled documents into token ids for training, in five stages.

Each stage is a function of the session, the documents that the stage before kept, and the
folder of the source tables. ``run`` writes every stage's result to the cluster's shared folder
and gives the next stage what it reads back, so a lost executor costs part of one stage.
All stages but the last return the columns they got.

A repeated row goes or stays with its like, but for the near-duplicate stage, which keeps one.
Documents without an id are judged only by rules that need none, and stay otherwise. Null texts
fail the quality rules. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm.decontamination import benchmark_matches, question_and_answer
from omnicohort.llm.near_duplicates import near_duplicate_groups
from omnicohort.llm.quality_rules import quality_verdicts
from omnicohort.llm.secret_scan import redact_secrets
from omnicohort.llm.tables import materialise, read_table
from omnicohort.llm.tokenization import encode_texts, word_vocabulary


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or whose perplexity is far from their language's."""
    return _without(docs, quality_verdicts(docs).where("not kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    groups = materialise(near_duplicate_groups(docs), "near-duplicates")
    left = _without(docs, groups.where("not kept"))
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def clean_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    items = question_and_answer(read_table(spark, source_dir, "benchmark"))
    return _without(docs, benchmark_matches(docs, items))


def redacted_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return redact_secrets(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, word_vocabulary()).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secrets", redacted_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
