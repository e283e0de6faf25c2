"""Operators over documents give no rows for an empty table."""

import os

from pyspark.sql import functions as F

from omnicohort.llm import quality_classifier, tokenization


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    held_out = F.col("doc_id") % 4 == 2
    scores = quality_classifier.quality_scores(docs, labels, held_out)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"] and scores.count() == 0
    path = tokenization.word_vocabulary(os.environ["TOKENIZER_DIR"])
    assert tokenization.encode_texts(docs, path).count() == 0 and tokenization.round_trip_digests(docs, path).count() == 0
