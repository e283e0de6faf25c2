"""Release notes: the rows that came and went, on a small made-up cohort and against reference SQL."""

from __future__ import annotations

import datetime as dt

from omnicohort.plans import changes
from tests.helpers import assert_same_rows
from tests.landing import write_landing
from tests.test_golden import T0, cohort_files

MIDDLE, LATER = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
# A correction repeats a subject ID, which removes the subject; a matrix is sent again.
MORE = {
    "subjects/fix.csv": ("subjects", "SubjectID,R,S,A,B,G,I\nS4,A,F,41,20,90,IR\nNEW,A,F,41,20,90,IR", LATER),
    "proteome/again.tsv": ("proteome", "SampleID\tP1\nZNQOVZV-1\t3\nZNQOVZV-1\t3\nNEW-1\t-0", LATER),
}


def test_changed_rows_are_written_as_often_as_they_changed(spark, scratch_dir):
    source_dir = write_landing(f"{scratch_dir}/landing", cohort_files(MORE))
    report = {r.table_name: tuple(r)[1:] for r in changes.release_changes_to(spark, source_dir, f"{scratch_dir}/notes", MIDDLE).collect()}
    assert report == {
        "subject": (6, 6, 1, 1), "sample": (7, 8, 1, 0), "visits": (7, 8, 1, 0), "abundance": (11, 14, 3, 0), "annotation": (12, 12, 0, 0), "rejects": (2, 4, 2, 0),
    }
    notes = lambda table, change: spark.read.parquet(f"{scratch_dir}/notes/{table}/change={change}").collect()
    assert [r.subject_id for r in notes("subject", "added")] == ["NEW"] and [r.subject_id for r in notes("subject", "removed")] == ["S4"]
    assert_same_rows(notes("abundance", "added"), [("proteome", "ZNQOVZV-1", "P1", 3.0)] * 2 + [("proteome", "NEW-1", "P1", 0.0)])


def test_going_back_swaps_added_and_removed(spark, scratch_dir):
    source_dir = write_landing(f"{scratch_dir}/landing", cohort_files(MORE))
    back = changes.release_changes_to(spark, source_dir, f"{scratch_dir}/notes", LATER + dt.timedelta(days=1), MIDDLE)
    assert {r.table_name: (r.n_added, r.n_removed) for r in back.collect()}["abundance"] == (0, 3)
