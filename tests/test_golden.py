"""A small hand-written cohort whose cleaned tables and answers are worked out by hand.

All IDs and values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from omnicohort.cohort import Cohort
from omnicohort.plans import questions
from tests.helpers import assert_same_rows
from tests.landing import write_landing

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

SUBJECTS = """SubjectID,Race,Sex,Age,BMI,SSPG_Level,Insulin_Status
ZOZOW1T,C,M,71.5,25,120,IR
ZNQOVZV,unknown,F,70,18.5,NA,Unknown
S3,Unknown,F,NA,24.9,80,IR
S4,A,F,40,24.95,90,unknown
S5,A,f,30,NA,NA,IS
S6,A,F,old,22,90,IR
S7,A,F,50,,90,IR
S8,NA,M,nan,30,90,IR"""

TRANSCRIPTOME = "SampleID\tA1BG\tA2M\tA2M\nZOZOW1T-01\t1.5\t0\t2\nZOZOW1T-02\t7.25\tNA\nZNQOVZV-01\t9\t1d\tNaN"
PROTEOME = "SampleID\tP1\nZNQOVZV-1\t3\nS6-01\t4"
METABOLOME = ("SampleID\tnHILIC_121.0505_3.5\tnHILIC_130.0872_6.3\nZOZOW1T-01\t1e3\t-2\n"
              "S3-01\tNA\tNA\nS8-01\tNaN\tNA")
ANNOTATION = """PeakID,Metabolite,KEGG,HMDB,Chemical_Class,Pathway
nHILIC_121.0505_3.5,alpha(1)|beta(2),C1|C2,H1,Acid,PathA
nHILIC_130.0872_6.3,gamma,C1|C9,,Acid,
nHILIC_133.0506_2.3,PC(16:0)|d(1)(2)|e (3),|C3,,Lipid,PathA
X1,a|b|c|d|e,,,Lipid,PathA
X2,,C4,,Lipid,PathB"""


def cohort_files(extra: dict | None = None) -> dict:
    files = {
        "subjects/s.csv": ("subjects", SUBJECTS, T0),
        "transcriptome/t.tsv": ("transcriptome", TRANSCRIPTOME, T0),
        "proteome/p.tsv": ("proteome", PROTEOME, T0),
        "metabolome/m.tsv": ("metabolome", METABOLOME, T0),
        "annotation/a.csv": ("annotation", ANNOTATION, T0),
    }
    files.update(extra or {})
    return files


@pytest.fixture()
def golden(spark, scratch_dir):
    return Cohort(spark, write_landing(scratch_dir, cohort_files()))


def test_tables(golden):
    subject = {r.subject_id: r for r in golden.subject.collect()}
    assert sorted(subject) == ["S3", "S4", "S5", "S8", "ZNQOVZV", "ZOZOW1T"]
    assert subject["S3"].race == "Unknown" and subject["S3"].age is None
    assert subject["S4"].insulin_status == "unknown"
    assert subject["S8"].race == "NA" and subject["S8"].age is None
    assert subject["ZNQOVZV"].race is None and subject["ZNQOVZV"].insulin_status is None
    assert golden.sample.count() == 7 and golden.visits.count() == 7
    by_layer = {}
    for r in golden.abundance.collect():
        by_layer.setdefault(r.layer, []).append(r.abundance)
    assert sorted(by_layer["transcriptome"], key=str) == sorted([1.5, 0.0, 2.0, 7.25, 9.0, None], key=str)
    assert len(by_layer["proteome"]) == 2
    assert sorted(by_layer["metabolome"], key=str) == sorted([1000.0, -2.0, None], key=str)
    names = [r.metabolite_name for r in golden.annotation.collect()]
    assert len(names) == 12
    assert {"PC(16:0)", "d(1)", "e ", ""} <= set(names)
    assert "C9" not in {r.kegg_id for r in golden.annotation.collect()}
    rejects = {(r.source, r.reason, r.line.split(",")[0]) for r in golden.rejects.collect()}
    assert rejects == {("subjects", "bad_number", "S6"), ("subjects", "bad_number", "S7")}


def test_questions(golden):
    assert_same_rows(questions.older_subjects_in(golden).collect(), [("ZOZOW1T", 71.5)])
    assert [r.subject_id for r in questions.bmi_range_in(golden).collect()] == ["ZNQOVZV", "S3"]
    assert sorted(r.visit_id for r in questions.subject_visits_in(golden).collect()) == ["01", "1"]
    assert sorted(r.subject_id for r in questions.subjects_with_layer_in(golden).collect()) == [
        "S8", "ZOZOW1T"]
    assert sorted(r.kegg_id for r in questions.peak_kegg_ids_in(golden).collect()) == ["", "C1", "C2", "C3"]
    assert_same_rows(questions.age_summary_in(golden).collect(), [(30.0, 71.5, 52.875)])
    assert [tuple(r) for r in questions.pathway_counts_in(golden).collect()] == [("PathA", 10)]
    assert questions.max_abundance_in(golden).first().max_abundance == 7.25
    assert_same_rows(questions.age_bmi_in(golden).collect(), [(71.5, 25.0), (70.0, 18.5), (40.0, 24.95)])


@pytest.mark.parametrize(
    "extra,source,reason",
    [
        ({"subjects/s2.csv": ("subjects", "SubjectID,R,S,A,B,G,I\nS9,A,F,40", T0)}, "subjects", "field_count"),
        ({"subjects/s2.csv": ("subjects", "SubjectID,R,S,A,B,G,I\nS4,A,F,41,20,90,IR", T0)}, "subjects", "duplicate_key"),
        ({"annotation/b.csv": ("annotation", "PeakID,M,K,H,C,P\nX3,1,7-dimethylxanthine,C5,H5,Base,PathB", T0)},
         "annotation", "field_count"),
        ({"metabolome/m2.tsv": ("metabolome", "SampleID\tnHILIC_121.0505_3.5\nS3\t1", T0)}, "metabolome", "sample_id"),
        ({"metabolome/m2.tsv": ("metabolome", "SampleID\tnHILIC_121.0505_3.5\nS3-01-b\t1", T0)}, "metabolome", "sample_id"),
        ({"metabolome/m2.tsv": ("metabolome", "SampleID\tnHILIC_121.0505_3.5\nS3-02\t1\t2", T0)}, "metabolome", "field_count"),
    ],
)
def test_malformed_lines_are_rejected(spark, scratch_dir, extra, source, reason):
    cohort = Cohort(spark, write_landing(scratch_dir, cohort_files(extra)))
    got = {(r.source, r.reason) for r in cohort.rejects.collect()}
    assert (source, reason) in got
    if source == "metabolome":
        assert cohort.sample.count() == 7
        assert cohort.layer_abundance("metabolome").count() == 3


def test_duplicate_subject_rejects_every_copy(spark, scratch_dir):
    extra = {"subjects/s2.csv": ("subjects", "SubjectID,R,S,A,B,G,I\nS4,A,F,41,20,90,IR", T0)}
    cohort = Cohort(spark, write_landing(scratch_dir, cohort_files(extra)))
    assert "S4" not in {r.subject_id for r in cohort.subject.collect()}
    dup = [r for r in cohort.rejects.collect() if r.reason == "duplicate_key"]
    assert len(dup) == 2


def test_blank_lines_crlf_and_repeated_delivery_change_nothing(spark, scratch_dir):
    files = cohort_files()
    files["subjects/s.csv"] = ("subjects", SUBJECTS.replace("\n", "\r\n") + "\n\n", T0)
    files["metabolome/m.tsv"] = ("metabolome", METABOLOME + "\n  \n", T0)
    cohort = Cohort(spark, write_landing(scratch_dir, files))
    assert cohort.subject.count() == 6
    assert cohort.abundance.count() == 11
    assert cohort.rejects.count() == 2


def test_missing_source_loads_as_empty(spark, scratch_dir):
    import os

    folder = write_landing(scratch_dir, cohort_files())
    empty = os.path.join(scratch_dir, "without-proteome")
    os.makedirs(empty)
    for name in os.listdir(folder):
        if name != "proteome_lines.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(empty, name))
    cohort = Cohort(spark, empty)
    assert cohort.sample.count() == 5
    assert cohort.layer_abundance("proteome").count() == 0
