"""Means per subject where one subject has too many lines for a task."""

from __future__ import annotations

from pyspark.sql import functions as F

from omnicohort import cohort as cohorts
from omnicohort.cohort import Cohort
from omnicohort.plans.profiles import subject_means
from tests.helpers import assert_same_rows


def test_a_large_subject_is_spread_over_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(cohorts, "LEAST_TASK_BYTES", 1 << 10)  # several tasks for a small table
    expected = subject_means(Cohort(spark, sf0001), "proteome").collect()
    monkeypatch.setattr(cohorts, "SUBJECT_LINES", 3)
    cohort = Cohort(spark, sf0001)
    assert cohort.large_subjects
    _, spread = cohort.subject_abundance("proteome")
    tasks = spread.select("subject_id", F.spark_partition_id().alias("task")).groupBy("subject_id").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] > 1
    assert_same_rows(subject_means(cohort, "proteome").collect(), expected)
