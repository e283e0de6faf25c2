"""Properties of the loaders: counts that must agree, independence from partitioning,
a matrix wider than CSV readers allow, and the strict load.

Matrix texts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from omnicohort.cohort import Cohort
from omnicohort.functions import is_number
from omnicohort.operators import matrices
from omnicohort.plans import dataset
from omnicohort.sources import lines as src
from omnicohort.sources.dataset import Dataset
from tests.helpers import assert_same_rows
from tests.landing import write_landing


def test_accepted_plus_rejected_equals_data_lines(spark, odd):
    cohort = Cohort(spark, odd)
    rejects = {r.source: r.n for r in cohort.rejects.groupBy("source").agg(F.count("*").alias("n")).collect()}
    accepted = {
        "subjects": cohort.subject.count(),
        "annotation": cohort.annotation_lines.filter("reason IS NULL").count(),
    }
    for layer in src.LAYERS:
        accepted[layer] = matrices.accepted(cohort.layer_lines(layer)).count()
    for source in src.ALL_SOURCES:
        data = src.data_lines(cohort.unique_lines(source), source).count()
        assert accepted[source.name] + rejects.get(source.name, 0) == data, source.name


def test_melt_rows_equal_number_cells_and_annotation_rows_equal_names(spark, odd):
    cohort = Cohort(spark, odd)
    cells = matrices.melt_cells(cohort.accepted_matrix_lines)
    assert cohort.abundance.count() == cells.filter(is_number("cell")).count()
    ok = cohort.annotation_lines.filter("reason IS NULL")
    names = ok.select(F.sum(F.size(F.split(F.get("fields", 1), "[|]", -1))).alias("n")).first().n
    assert cohort.annotation.count() == names


@pytest.mark.parametrize("partitions", ["1", "3", "29"])
def test_results_do_not_depend_on_partitioning(spark, odd, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    expected = Cohort(spark, odd).rejects.collect(), Cohort(spark, odd).abundance.groupBy("layer").count().collect()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        cohort = Cohort(spark, odd)
        got = cohort.rejects.collect(), cohort.abundance.groupBy("layer").count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(got[0], expected[0])
    assert_same_rows(got[1], expected[1])


def test_matrix_wider_than_csv_column_limit(spark, scratch_dir):
    n_rows, n_cols = 10, 21_000
    header = "SampleID\t" + "\t".join(f"g{i}" for i in range(n_cols))
    lines = [header]
    for r in range(n_rows):
        cells = ["NA" if (r + i) % 10 == 0 else f"{(r * i) % 997}.5" for i in range(n_cols)]
        lines.append(f"S{r}-1\t" + "\t".join(cells))
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    folder = write_landing(scratch_dir, {"transcriptome/wide.tsv": ("transcriptome", "\n".join(lines), at)})
    facts = Cohort(spark, folder).layer_abundance("transcriptome")
    row = facts.agg(F.count("*").alias("n"), F.sum("abundance").alias("s")).first()
    expected = [(r, i) for r in range(n_rows) for i in range(n_cols) if (r + i) % 10 != 0]
    assert row.n == len(expected) == 189_000
    assert row.s == sum((r * i) % 997 + 0.5 for r, i in expected)


def test_strict_load_refuses_rejected_lines_before_writing(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "ds")
    with pytest.raises(dataset.RejectedLines):
        dataset.load_dataset_to(spark, odd, root, strict=True)
    assert Dataset(spark, root).current() is None
    assert not os.path.exists(root)
