"""Dated visits, changes between them and drift within subjects, on small made-up cohorts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from omnicohort.cohort import Cohort
from omnicohort.plans import dataset, longitudinal
from omnicohort.sources.dataset import Dataset
from tests.landing import write_landing

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
LATER = T0 + dt.timedelta(days=9)
DAY = dt.date

# Made-up visit log lines: what each one tests follows from its reason or from the visits below.
LOG = """SubjectID,VisitID,VisitDate
S1,1,2024-01-10
S1,2,2024-02-10
S1,02,2024-02-10
S1,3,2024-03-01
S1,4,NA
S1,5,2023-02-30
S1,6,0000-01-01
S1,7, 2024-01-01
S1,8,2024-1-1
S1,9,2024-01-01,moved
s1,1,2020-02-29
S2,1,2024-05-05"""
CORRECTIONS = "SubjectID,VisitID,VisitDate\nS1,3,NA\nS1,3,2024-13-01\nS2,1,2024-06-06\nS2,1,2024-07-07"


def visit_files(log: str = LOG) -> dict:
    return {"visits/a.csv": ("visit_log", log, T0), "visits/a_corrections.csv": ("visit_log", CORRECTIONS, LATER)}


def visits(df) -> dict:
    rows = df.collect()
    found = {(r.subject_id, r.visit_id): r.visit_date for r in rows}
    assert len(found) == len(rows)
    return found


def test_latest_line_dates_a_visit(spark, scratch_dir):
    header, *lines = LOG.split("\n")
    random.Random(1).shuffle(lines)
    expected = {
        ("S1", "1"): DAY(2024, 1, 10), ("S1", "2"): DAY(2024, 2, 10), ("S1", "02"): DAY(2024, 2, 10),
        ("S1", "3"): None, ("S1", "4"): None, ("s1", "1"): DAY(2020, 2, 29), ("S2", "1"): DAY(2024, 7, 7),
    }
    for name, log in (("given", LOG), ("shuffled", "\n".join([header, *lines]))):
        folder = write_landing(f"{scratch_dir}/{name}", visit_files(log))
        ds = Dataset(spark, f"{scratch_dir}/{name}-dataset")
        assert visits(longitudinal.load_visit_dates_to(spark, folder, ds.root)) == expected
        reasons = sorted((r.reason, r.source) for r in ds.table("visit_log_rejects").collect())
        assert reasons == [("bad_date", "visit_log")] * 5 + [("field_count", "visit_log")]


def test_reload_keeps_visit_dates(spark, scratch_dir):
    folder = write_landing(f"{scratch_dir}/landing", visit_files())
    root = f"{scratch_dir}/dataset"
    dated = visits(longitudinal.load_visit_dates_to(spark, folder, root))
    dataset.load_dataset_to(spark, folder, root, overwrite=True)
    assert visits(Dataset(spark, root).visit_dates) == dated


def test_changes_span_gaps_and_order_visits_of_a_day(spark, scratch_dir):
    matrix = "SampleID\tP1\tP2\nS1-1\t1\t5\nS1-2\tNA\t6\nS1-02\t4\t\nS1-3\t9\t9\nS1-4\t9\t9\nS2-1\t3\t3\nS3-1\t3\t3\nS1-1\t3\t5"
    folder = write_landing(scratch_dir, visit_files() | {"p.tsv": ("proteome", matrix, T0)})
    got = {(r.entity_id, r.from_visit_id, r.visit_id): (r.days, r.change) for r in longitudinal.subject_longitudinal_change(spark, folder).collect()}
    # Visit 2 has no value of P1, visit 02 none of P2; visit 3 lost its date.
    assert got == {("P1", "1", "02"): (31, 2.0), ("P2", "1", "2"): (31, 1.0)}


@pytest.fixture(scope="module")
def drifting(tmp_path_factory):
    """Forty samples of five made-up subjects, one with a single day and one with two visits on a day."""
    draw = random.Random(3)
    log, matrix = ["SubjectID,VisitID,VisitDate"], ["SampleID\tA\tB\tFLAT\tLINE"]
    for s in range(5):
        for v in range(8 if s else 3):
            day = DAY(2024, 1, 1) + dt.timedelta(days=0 if not s else (v // 2) * 97 + s)
            log.append(f"S{s},{v},{day}")
            matrix.append(f"S{s}-{v}\t{draw.gauss(50 * s, 1) + v / 9:.6f}\t{draw.gauss(0, 3):.6f}\t7.1\t{s * 10 + (day - DAY(2024, 1, 1)).days}")
    files = {"v.csv": ("visit_log", "\n".join(log), T0), "p.tsv": ("proteome", "\n".join(matrix), T0)}
    return files, str(tmp_path_factory.mktemp("drift"))


def test_changes_add_up_to_last_minus_first(spark, drifting):
    files, folder = drifting
    source_dir = write_landing(folder, files)
    changes, ends = defaultdict(float), {}
    for r in longitudinal.subject_longitudinal_change(spark, source_dir).collect():
        series = (r.subject_id, r.entity_id)
        changes[series] += r.change
        first, last = ends.get(series, (r, r))
        ends[series] = (min(first, r, key=lambda x: (x.from_date, x.from_visit_id)), max(last, r, key=lambda x: (x.visit_date, x.visit_id)))
    assert len(changes) == 20
    for series, (first, last) in ends.items():
        assert changes[series] == pytest.approx(last.value - first.from_value)


def test_trend_is_least_squares_with_an_intercept_per_subject(spark, drifting):
    files, folder = drifting
    source_dir = write_landing(folder, files)
    values = longitudinal.dated_values(Cohort(spark, source_dir)).toPandas()
    values["t"] = [d.toordinal() / 365.25 for d in values.visit_date]
    trends = {r.entity_id: r for r in longitudinal.entity_time_trend(spark, source_dir).collect()}
    for entity in ("A", "B"):
        v = values[(values.entity_id == entity) & (values.subject_id != "S0")]
        subjects = sorted(set(v.subject_id))
        design = np.column_stack([v.t - v.t.mean(), *((v.subject_id == s).astype(float) for s in subjects)])
        fit, _, _, _ = np.linalg.lstsq(design, v.value.to_numpy(), rcond=None)
        residual = v.value.to_numpy() - design @ fit
        freedom = len(v) - len(subjects) - 1
        error = np.sqrt(residual @ residual / freedom * np.linalg.inv(design.T @ design)[0, 0])
        got = trends[entity]
        assert (got.n_subjects, got.n_samples) == (4, 32)
        assert got.slope == pytest.approx(fit[0]) and got.t_stat == pytest.approx(fit[0] / error)
    assert trends["FLAT"].slope == pytest.approx(0) and trends["FLAT"].t_stat is None
    assert trends["LINE"].slope == pytest.approx(365.25) and trends["LINE"].t_stat is None


def test_a_constant_added_to_one_subject_changes_no_trend(spark, drifting):
    files, folder = drifting
    lines = files["p.tsv"][1].split("\n")
    moved = [x if not x.startswith("S2-") else "\t".join([x.split("\t")[0], *(str(float(c) + 1000) for c in x.split("\t")[1:])]) for x in lines]
    found = []
    for name, text in (("as-is", "\n".join(lines)), ("moved", "\n".join(moved))):
        source_dir = write_landing(f"{folder}/{name}", files | {"p.tsv": ("proteome", text, T0)})
        found.append({r.entity_id: (r.slope, r.t_stat) for r in longitudinal.entity_time_trend(spark, source_dir).collect()})
    for entity in ("A", "B"):
        assert found[1][entity] == pytest.approx(found[0][entity])


def test_no_visit_log_gives_no_changes(spark, scratch_dir):
    folder = write_landing(scratch_dir, {"p.tsv": ("proteome", "SampleID\tP1\nS1-1\t1", T0)})
    assert longitudinal.load_visit_dates(spark, folder).count() == 0
    assert longitudinal.subject_longitudinal_change(spark, folder).count() == 0
    assert longitudinal.entity_time_trend(spark, folder).count() == 0
