"""Dataset jobs: load, refusal, overwrite, resume, append, upsert and text export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from omnicohort import schemas
from omnicohort.cohort import Cohort, ReceivedCohort
from omnicohort.plans import dataset
from omnicohort.session import Files
from omnicohort.sources.dataset import Dataset, DatasetNotEmpty, write_facts
from omnicohort.sources.lines import LAYERS, SUBJECTS, unique_lines
from tests.helpers import assert_same_rows


def counts(df) -> dict:
    return {r.table_name: r.n_rows for r in df.collect()}


def expected_counts(cohort: Cohort) -> dict:
    return {name: df.count() for name, df in cohort.tables().items()}


def test_load_refuse_and_reload(spark, odd, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "ds")
    first = counts(dataset.load_dataset_to(spark, sf0001, root))
    assert first == expected_counts(Cohort(spark, sf0001))
    before = Dataset(spark, root).current()
    with pytest.raises(DatasetNotEmpty):
        dataset.load_dataset_to(spark, odd, root)
    assert Dataset(spark, root).current() == before
    second = counts(dataset.load_dataset_to(spark, odd, root, overwrite=True))
    assert second == expected_counts(Cohort(spark, odd))
    ds = Dataset(spark, root)
    assert_same_rows(ds.subject.collect(), Cohort(spark, odd).subject.collect())
    assert_same_rows(ds.abundance.collect(), Cohort(spark, odd).abundance.collect())


def test_resume_after_stop(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "ds")
    ds = Dataset(spark, root)
    run_id = ds.start_run("load")
    cohort = Cohort(spark, odd)
    ds.write_table(run_id, "subject", cohort.subject)
    # Files of a table whose write stopped before being marked done.
    cohort.sample.write.parquet(ds.attempt_path(run_id, "sample"))
    assert ds.current() is None
    resumed = counts(dataset.load_dataset_to(spark, odd, root, resume=True))
    assert resumed == expected_counts(cohort)
    assert_same_rows(Dataset(spark, root).sample.collect(), cohort.sample.collect())
    again = counts(dataset.load_dataset_to(spark, odd, root, resume=True))
    assert again == resumed


def test_resume_leaves_a_stopped_append_alone(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "ds")
    loaded = counts(dataset.load_dataset_to(spark, sf0001, root))
    ds = Dataset(spark, root)
    ds.write_table(ds.start_run("append"), "sample", ds.sample.limit(0))
    assert counts(dataset.load_dataset_to(spark, sf0001, root, resume=True)) == loaded


def test_resume_of_a_created_dataset_loads_it(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "ds")
    dataset.create_dataset_at(spark, root)
    assert counts(dataset.load_dataset_to(spark, sf0001, root, resume=True)) == expected_counts(Cohort(spark, sf0001))


def test_stopped_manifest_write_is_never_read(spark, scratch_dir):
    files, path = Files(spark), os.path.join(scratch_dir, "m", "1.json")
    assert files.write_json_once(path, {"a": 1}) and not files.write_json_once(path, {"a": 2})
    assert files.read_json(path) == {"a": 1} and files.list_names(os.path.join(scratch_dir, "m")) == ["1.json"]


def test_one_large_subject_file_spreads_over_tasks(spark):
    lines = spark.range(20_000).select(
        F.lit("subjects/a.csv").alias("file"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("line"), F.current_timestamp().alias("received_at")
    )
    unique = unique_lines(lines, SUBJECTS).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in unique.groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 20_000 and max(sizes) <= 20_000 / 4


def test_append_equals_full_load(spark, odd, scratch_dir):
    cutoff = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    root = os.path.join(scratch_dir, "ds")
    ds = Dataset(spark, root)
    run_id = ds.start_run("load")
    ds.publish({}, run_id)
    dataset.append_matrix_lines(ds, ReceivedCohort(spark, odd, before=cutoff))
    added = dataset.append_matrix_lines(ds, ReceivedCohort(spark, odd, since=cutoff))
    full = Cohort(spark, odd)
    for name in ("sample", "visits", "abundance"):
        assert_same_rows(ds.table(name).collect(), getattr(full, name).collect())
    from omnicohort.operators import matrices

    assert_same_rows(ds.rejects.collect(), matrices.matrix_rejects(full.matrix_lines).collect())
    again = dataset.append_matrix_lines(ds, ReceivedCohort(spark, odd, since=cutoff))
    assert all(r.n_rows_added == 0 for r in again.collect())
    assert {r.table_name for r in added.collect()} == {"sample", "visits", "abundance", "rejects"}


def test_upsert_is_order_free_and_idempotent(spark, odd):
    from omnicohort.operators import subjects
    from omnicohort.sources import lines as src

    cands = subjects.upsert_candidates(Cohort(spark, odd).unique_lines(src.SUBJECTS))
    whole = dataset.merge_subjects(None, cands)
    late, early = cands.filter("received_at >= '2026-03-01'"), cands.filter("received_at < '2026-03-01'")
    in_batches = dataset.merge_subjects(dataset.merge_subjects(None, late), early)
    twice = dataset.merge_subjects(whole, cands)
    assert_same_rows(in_batches.collect(), whole.collect())
    assert_same_rows(twice.collect(), whole.collect())
    ids = [r.subject_id for r in whole.collect()]
    assert len(ids) == len(set(ids))


def test_export_tsv_round_trip(spark, odd):
    lines = [r.line for r in dataset.export_tsv(spark, odd).collect()]
    subject = Cohort(spark, odd).subject.collect()
    assert len(lines) == len(subject)

    def parse(line):
        out = []
        for i, cell in enumerate(line.split("\t")):
            if cell == "None":
                out.append(None)
            elif i in (3, 4, 5):
                out.append(float(cell))
            else:
                out.append(cell)
        return tuple(out)

    assert_same_rows([parse(x) for x in lines], [tuple(r) for r in subject])


def test_export_query_tsv_orders(spark, sf001):
    out = dataset.export_query_tsv(spark, sf001).collect()
    q7 = [r.line.split("\t") for r in sorted((r for r in out if r.query_no == 7), key=lambda r: r.line_no)]
    counts_ = [int(c) for _, c in q7]
    assert counts_ == sorted(counts_, reverse=True)
    assert sum(1 for r in out if r.query_no == 6) == 1
    assert sum(1 for r in out if r.query_no == 8) == 1


def test_lines_are_numbered_across_files_and_blocks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "text")
    spark.range(0, 5000, numPartitions=7).select(F.format_string("%05d", "id").alias("value")).write.text(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = {r.line_no: r.line for r in dataset.read_lines_in_order(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: f"{i:05d}" for i in range(5000)}


def test_facts_are_written_layer_by_layer(spark, sf0001, scratch_dir):
    facts = Cohort(spark, sf0001).abundance.filter("layer <> 'proteome'")
    path = os.path.join(scratch_dir, "facts")
    write_facts(facts, path)
    assert {n for n in os.listdir(path) if n.startswith("layer=")} == {f"layer={layer}" for layer in LAYERS}
    written = spark.read.schema(schemas.ABUNDANCE).parquet(path).select(facts.columns)
    assert facts.exceptAll(written).isEmpty() and written.exceptAll(facts).isEmpty()
