"""Erasing subjects and compacting facts: what is left on disk, and runs that stop or repeat."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from omnicohort.cohort import Cohort, ReceivedCohort
from omnicohort.plans import dataset, longitudinal, maintenance
from omnicohort.plans.profiles import finite_facts
from omnicohort.session import Files
from omnicohort.sources.dataset import Dataset
from tests.helpers import assert_same_rows, duck
from tests.landing import write_landing
from tests.test_golden import PROTEOME, T0, cohort_files

# Made-up lines of subject S3 in other spellings, some of them refused.
EXTRA = {
    "subjects/x.csv": ("subjects", "SubjectID,R,S,A,B,G,I\n  s3,A,F\nS3X,A,F\nAS3,A,F", T0),
    "proteome/x.tsv": ("proteome", "SampleID\tP1\ns3-7\t5\nS3-a-b\t5\nS4-1\t6\nS4-1\t6", T0),
    "visits/x.csv": ("visit_log", "SubjectID,VisitID,VisitDate\nS3,01,2024-01-01\ns3,7,soon\nS4,1,2024-01-02", T0),
    "annotation/x.csv": ("annotation", "PeakID,M,K,H,C,P\nS3,too,few", T0),
}


def stored_texts(root: str) -> list[str]:
    texts = []
    for path in Path(root).rglob("*"):
        if path.suffix == ".parquet":
            for column in pq.read_table(path, partitioning=None).columns:
                texts += [str(v) for v in column.to_pylist()]
        elif path.is_file():
            texts.append(path.read_bytes().decode("latin-1"))
    return texts


@pytest.fixture()
def loaded(spark, scratch_dir):
    source_dir = write_landing(f"{scratch_dir}/landing", cohort_files(EXTRA))
    ds = Dataset(spark, f"{scratch_dir}/dataset")
    dataset.load_dataset_to(spark, source_dir, ds.root)
    longitudinal.load_visit_dates_to(spark, source_dir, ds.root)
    return ds


def test_no_stored_file_holds_an_erased_subject(loaded):
    before = {name: loaded.table(name).collect() for name in loaded.current()["tables"] if name != dataset.LOADED_LINES}
    report = {r.table_name: (r.n_deleted, r.n_rows) for r in maintenance.erase_subjects_in(loaded, ["s3", "nobody"]).collect()}
    assert report == {
        # "S3X" only begins with the ID; a refused line can't be told from one of S3's, so it goes.
        "subject": (1, 5), "sample": (2, 7), "visits": (2, 7), "abundance": (1, 13), "annotation": (0, 12), "rejects": (3, 4),
    }
    for name, rows in before.items():
        kept = [r for r in rows if "annotation" in (name, r[0]) or not any(str(v).strip().upper().startswith("S3") for v in r)]
        assert_same_rows(loaded.table(name).collect(), kept)
    left = [t for t in stored_texts(loaded.root) if t.strip().upper().startswith("S3") and t != "S3,too,few"]
    assert left == []


def test_erasing_again_deletes_nothing(loaded):
    maintenance.erase_subjects_in(loaded, ["S3"])
    version = loaded.current()
    again = maintenance.erase_subjects_in(loaded, ["S3"]).collect()
    assert all(r.n_deleted == 0 for r in again) and loaded.current() == version
    with pytest.raises(ValueError):
        maintenance.erase_subjects_in(loaded, ["S4", ""])


@pytest.mark.parametrize("stop_at", ["sample", "publish", "remove_replaced"])
def test_a_stopped_erasure_can_be_repeated(loaded, monkeypatch, stop_at):
    write = Dataset.write_table

    def stopping_write(self, run_id, table, df, **options):
        entry = write(self, run_id, table, df, **options)
        if table == stop_at:
            raise InterruptedError
        return entry

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(Dataset, "write_table", stopping_write)
        if stop_at in ("publish", "remove_replaced"):
            m.setattr(Dataset, stop_at, stop)
        with pytest.raises(InterruptedError):
            maintenance.erase_subjects_in(loaded, ["S3"])
    assert loaded.sample.count() == (7 if stop_at == "remove_replaced" else 9)
    left = {r.table_name: r.n_rows for r in maintenance.erase_subjects_in(loaded, ["S3"]).collect()}
    assert left == {"subject": 5, "sample": 7, "visits": 7, "abundance": 13, "annotation": 12, "rejects": 4}
    assert not [t for t in stored_texts(loaded.root) if t.upper().startswith("S3-")]


def test_files_of_other_processes_are_named_and_left(loaded, monkeypatch):
    monkeypatch.setattr(Files, "_own", set())
    old = loaded.current()["tables"]["sample"]["paths"]
    maintenance.erase_subjects_in(loaded, ["S3"])
    assert set(old) <= set(loaded.remove_replaced()) and all(os.path.isdir(p) for p in old)


def test_an_append_during_a_rewrite_is_not_lost(spark, loaded, scratch_dir):
    start = loaded.current()
    more = write_landing(f"{scratch_dir}/more", {"proteome/new.tsv": ("proteome", PROTEOME.replace("S6", "S9"), T0)})
    dataset.append_matrix_lines(loaded, ReceivedCohort(spark, more))
    with pytest.raises(RuntimeError, match="repeat"):
        loaded.publish(start["tables"], "run", replaces=start)
    assert "S9" in {r.subject_id for r in loaded.sample.collect()}


def test_default_subject_matches_reference_sql(spark, odd):
    assert_same_rows(maintenance.erase_subjects(spark, odd).collect(), duck(odd).execute(maintenance.ERASE_SUBJECTS_SQL).fetchall())


@pytest.fixture(scope="module")
def batches(spark, sf001, tmp_path_factory):
    ds = Dataset(spark, str(tmp_path_factory.mktemp("batches")))
    cuts = [None, *(dt.datetime(2026, m, 1, tzinfo=dt.timezone.utc) for m in (3, 5, 8)), None]
    for since, before in zip(cuts[:-1], cuts[1:]):
        dataset.append_matrix_lines(ds, ReceivedCohort(spark, sf001, since=since, before=before))
    return ds


def row_groups(ds: Dataset, layer: str) -> list[tuple[str, str]]:
    """The least and greatest entity of each stored row group of a layer."""
    ends = []
    for folder in ds.current()["tables"]["abundance"]["paths"]:
        for path in Path(folder).glob(f"layer={layer}/*.parquet"):
            meta = pq.ParquetFile(path).metadata
            column = meta.schema.names.index("entity_id")
            for g in range(meta.num_row_groups):
                stats = meta.row_group(g).column(column).statistics
                ends.append((stats.min, stats.max))
    return ends


def test_compacted_facts_are_the_same_and_lie_by_entity(spark, batches):
    count = lambda: sorted(tuple(r) for r in batches.abundance.groupBy("layer", "entity_id", F.coalesce("abundance", F.lit(-1.0)), "sample_id").count().collect())
    before, old = count(), batches.current()["tables"]
    report = {r.layer: r for r in maintenance.compact_facts_in(batches).collect()}
    assert count() == before
    assert set(report) == {"transcriptome", "proteome", "metabolome"}
    assert all(r.n_files == 1 for r in report.values()) and report["transcriptome"].n_files_before > 1
    assert {n: t for n, t in batches.current()["tables"].items() if n != "abundance"} == {n: t for n, t in old.items() if n != "abundance"}
    assert not any(os.path.exists(p) for p in old["abundance"]["paths"])
    ends = row_groups(batches, "transcriptome")
    entity = finite_facts(batches.layer_abundance("transcriptome")).agg(F.max("entity_id")).first()[0]
    assert len(ends) >= 3 and sum(low <= entity <= high for low, high in ends) == 1


def test_batches_can_follow_a_compaction(spark, batches, sf001):
    maintenance.compact_facts_in(batches)
    n = batches.abundance.count()
    again = dataset.append_matrix_lines(batches, ReceivedCohort(spark, sf001))
    assert {r.n_rows_added for r in again.collect()} == {0} and batches.abundance.count() == n


def test_compacting_an_empty_dataset(spark, scratch_dir):
    assert maintenance.compact_facts_in(Dataset(spark, f"{scratch_dir}/none")).count() == 0
    dataset.create_dataset_at(spark, f"{scratch_dir}/empty")
    assert maintenance.compact_facts_in(Dataset(spark, f"{scratch_dir}/empty")).count() == 0


def test_samples_of_several_spellings_become_one(spark, scratch_dir):
    # Made-up samples whose IDs differ by case and by zeros before the visit.
    files = {
        "a.tsv": ("proteome", "SampleID\tP1\tP2\nAb-01\t1\t2\nab-1\t3\tNA\nAB-10\t5\t5\né-000\t1\t1", T0),
        "b.tsv": ("metabolome", "SampleID\tM1\nAB-001\t7\nX-\t1\nX-0\tNA", T0 + dt.timedelta(days=1)),
    }
    source_dir = write_landing(f"{scratch_dir}/landing", files)
    ds = Dataset(spark, f"{scratch_dir}/dataset")
    dataset.load_dataset_to(spark, source_dir, ds.root)
    expected = {
        "AB-1": (["AB-001", "Ab-01", "ab-1"], 4), "AB-10": (["AB-10"], 2), "é-0": (["é-000"], 2), "X-": (["X-"], 1), "X-0": (["X-0"], 0),
    }
    assert {r.sample_id: (r.former_ids, r.n_facts) for r in maintenance.unify_sample_ids_in(ds).collect()} == expected
    version = ds.current()
    assert sorted(r.sample_id for r in ds.sample.collect()) == sorted(expected) and ds.visits.count() == 5
    assert ds.abundance.join(ds.sample, "sample_id", "left_anti").count() == 0
    again = {r.sample_id: (r.former_ids, r.n_facts) for r in maintenance.unify_sample_ids_in(ds).collect()}
    assert again == {s: ([s], n) for s, (_, n) in expected.items()} and ds.current() == version


def test_only_lines_outside_the_ledger_are_new(spark, sf0001):
    cohort = Cohort(spark, sf0001)
    lines = cohort.matrix_line_status.select("layer", "file", "line_no")
    loaded = spark.createDataFrame(lines.filter("line_no % 2 = 0").collect(), dataset.LOADED_LINES_SCHEMA)
    key = ["layer", "file", "line_no"]
    new = dataset.NewLines(cohort, loaded).accepted_matrix_lines.select(*key)
    assert_same_rows(new.collect(), cohort.accepted_matrix_lines.filter("line_no % 2 = 1").select(*key).collect())
