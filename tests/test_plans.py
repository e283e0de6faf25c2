"""Plan shapes that matter at scale: no Python in the hot path, pushdown, partition pruning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from omnicohort import cohort as cohorts
from omnicohort.cohort import Cohort
from omnicohort.operators import matrices
from omnicohort.plans import dataset, factors, integrity, profiles, questions
from omnicohort.sources.dataset import Dataset
from omnicohort.sources.lines import MATRICES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_queries(spark, sf0001):
    cohort = Cohort(spark, sf0001)
    for df in (cohort.abundance, cohort.rejects, profiles.entity_summary_in(cohort),
               questions.subjects_with_layer_in(cohort)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_layer_filter_prunes_partitions(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "ds")
    dataset.load_dataset_to(spark, sf0001, root)
    df = Dataset(spark, root).layer_abundance("transcriptome")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(layer" in text and "transcriptome" in text


def test_header_attach_reads_once_and_shuffles_once(spark, sf0001):
    text = plan(Cohort(spark, sf0001).layer_lines("proteome"))
    # The landing table is scanned once and hash-partitioned by file once; deduplication
    # and the header window reuse that partitioning.
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("FileScan parquet") == 1


def test_cells_of_a_sample_are_combined_where_its_lines_are(spark, sf0001):
    cohort = Cohort(spark, sf0001)
    lines = matrices.accepted_by_sample([(source, cohort.raw_lines(source)) for source in MATRICES], 4)
    text = plan(profiles.cell_means(matrices.melt(lines)))
    assert text.count("Exchange hashpartitioning(sample_id") == 1
    # Lines move, not the facts melted from them.
    assert "Exchange" not in text.partition("Generate posexplode")[0]


@pytest.mark.parametrize("query", [
    profiles.normalized_abundance,
    integrity.conflicting_cells,
    profiles.top_entities_per_sample,
    profiles.sample_summary,
    profiles.entity_summary,
    profiles.abundance_zscores,
    integrity.distinct_abundance,
])
def test_facts_stay_with_their_sample(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(cohorts, "LEAST_TASK_BYTES", 1 << 10)  # several tasks for a small table
    moves = [line for line in plan(query(spark, sf0001)).split("\n") if "Exchange hashpartitioning" in line]
    assert any("hashpartitioning(sample_id#" in line for line in moves)
    assert not any("sample_id#" in line and "entity_id#" in line for line in moves)


@pytest.mark.parametrize("query", [
    profiles.differential_abundance_ir_is,
    profiles.entity_sspg_correlation,
    factors.entity_factor_effects,
])
def test_facts_stay_with_their_subject(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(cohorts, "LEAST_TASK_BYTES", 1 << 10)  # several tasks for a small table
    moves = [line for line in plan(query(spark, sf0001)).split("\n") if "Exchange hashpartitioning" in line]
    assert any("hashpartitioning(subject_id#" in line for line in moves)
    assert not any("subject_id#" in line and "entity_id#" in line for line in moves)


def test_a_task_melts_a_bounded_number_of_facts(spark, sf001):
    tasks = Cohort(spark, sf001).abundance.groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.max("count")).first()[0] < 200_000


def test_a_cell_is_matched_with_the_number_grammar_once(spark, sf0001):
    assert plan(Cohort(spark, sf0001).abundance).count("RLIKE") == 1


def test_entities_are_ranked_in_the_order_of_samples(spark, sf0001):
    text = plan(profiles.top_entities_per_sample(spark, sf0001))
    sorts = [line for line in text.split("\n") if "Sort [" in line and "value#" in line]
    assert sorts and all("Sort [sample_id#" in line for line in sorts)
