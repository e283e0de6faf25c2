"""Streaming jobs end equal to the batch loaders, across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from omnicohort import schemas
from omnicohort.cohort import Cohort
from omnicohort.operators import matrices
from omnicohort.plans import dataset
from omnicohort.sources.lines import MATRICES, SUBJECTS, table_path
from omnicohort.streaming.matrices import MatrixStreamLoader
from omnicohort.streaming.subjects import SubjectStreamUpsert
from tests.helpers import assert_same_rows


def deliver(spark, source_dir, source, landing, months):
    lines = spark.read.schema(schemas.LINE).parquet(table_path(source_dir, source.table))
    month = F.date_format("received_at", "yyyy-MM")
    for m in months:
        lines.filter(month == m).write.mode("append").parquet(landing)


def months_of(spark, source_dir, source):
    lines = spark.read.schema(schemas.LINE).parquet(table_path(source_dir, source.table))
    return sorted(r[0] for r in lines.select(F.date_format("received_at", "yyyy-MM")).distinct().collect())


def test_matrix_stream_matches_batch(spark, odd, scratch_dir):
    landing = {m.name: os.path.join(scratch_dir, "landing", m.name) for m in MATRICES}
    loader = MatrixStreamLoader(spark, os.path.join(scratch_dir, "state"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    months = {m.name: months_of(spark, odd, m) for m in MATRICES}
    # Newest half first, then the older half: files arrive out of order.
    for leg in (1, 0):
        for m in MATRICES:
            ms = months[m.name]
            half = len(ms) // 2
            deliver(spark, odd, m, landing[m.name], ms[half:] if leg == 1 else ms[:half])
        loader.run(landing, checkpoint, max_files_per_trigger=2)
    # Neither a restart with nothing new nor one that has lost its checkpoint adds anything.
    loader.run(landing, checkpoint, max_files_per_trigger=2)
    loader.run(landing, os.path.join(scratch_dir, "fresh-checkpoint"), max_files_per_trigger=50)
    loader.quarantine_headerless()
    batch = Cohort(spark, odd)
    assert_same_rows(loader.abundance().collect(), batch.abundance.collect())
    assert_same_rows(loader.rejects().collect(), matrices.matrix_rejects(batch.matrix_lines).collect())
    first = batch.accepted_matrix_lines.groupBy("sample_id").agg(F.min("received_at").alias("t"))
    expected = batch.sample.join(first, "sample_id").select("sample_id", "subject_id", "visit_id", "t")
    assert_same_rows(loader.registry().collect(), expected.collect())
    daily = loader.daily_counts().agg(F.sum("n_rejected"), F.sum("n_facts")).first()
    assert tuple(daily) == (loader.rejects().count(), batch.abundance.count())


def test_subject_stream_matches_upsert(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    upsert = SubjectStreamUpsert(spark, os.path.join(scratch_dir, "state"))
    months = months_of(spark, odd, SUBJECTS)
    for part in (months[len(months) // 2:], months[: len(months) // 2]):
        deliver(spark, odd, SUBJECTS, landing, part)
        upsert.run(landing, checkpoint)
    upsert.run(landing, os.path.join(scratch_dir, "fresh-checkpoint"))
    assert_same_rows(upsert.table().collect(), dataset.upsert_subjects(spark, odd).collect())


def test_lines_before_their_header_wait_then_melt(spark, scratch_dir):
    import datetime as dt

    from tests.landing import write_landing

    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up matrices: file a sends its data lines before its header; file b never sends one.
    a = "SampleID\tG1\tG2\tG3\nABC1234-101\t1.5\t2\tNA\nABC1234-102\t3\tjunk\t4e1\nXYZ9876-101\t0.5\t\t7"
    b = "SampleID\tG1\tG2\nQRS5555-101\t9\t8"
    files = {"transcriptome/a.tsv": ("transcriptome", a, at), "transcriptome/b.tsv": ("transcriptome", b, at)}
    source = write_landing(os.path.join(scratch_dir, "source"), files)
    lines = spark.read.schema(schemas.LINE).parquet(table_path(source, "transcriptome_lines"))
    delivered = lines.filter(~((F.col("file") == "transcriptome/b.tsv") & (F.col("line_no") == 0)))
    # The batch loader sees everything that is ever delivered.
    complete = os.path.join(scratch_dir, "complete")
    for m in MATRICES:
        table = table_path(complete, m.table)
        if m.name == "transcriptome":
            delivered.write.parquet(table)
        else:
            lines.limit(0).write.parquet(table)
    for name in ("subject_lines", "annotation_lines"):
        spark.read.schema(schemas.LINE).parquet(table_path(source, name)).write.parquet(table_path(complete, name))

    landing = {m.name: os.path.join(scratch_dir, "landing", m.name) for m in MATRICES}
    for m in MATRICES:
        lines.limit(0).write.parquet(landing[m.name])
    loader = MatrixStreamLoader(spark, os.path.join(scratch_dir, "state"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    delivered.filter(F.col("line_no") > 0).write.mode("append").parquet(landing["transcriptome"])
    loader.run(landing, checkpoint)
    assert loader.abundance().count() == 0
    delivered.filter(F.col("line_no") == 0).write.mode("append").parquet(landing["transcriptome"])
    loader.run(landing, checkpoint)
    loader.quarantine_headerless()

    batch = Cohort(spark, complete)
    assert batch.abundance.count() > 0
    assert_same_rows(loader.abundance().collect(), batch.abundance.collect())
    assert_same_rows(loader.rejects().collect(), matrices.matrix_rejects(batch.matrix_lines).collect())
    resolved = loader._state("resolved").select("file", "line_no").collect()
    assert sorted(resolved) == [("transcriptome/a.tsv", 1), ("transcriptome/a.tsv", 2),
                                ("transcriptome/a.tsv", 3), ("transcriptome/b.tsv", 1)]
