"""The command line: load a landing folder, then ask a question of the dataset."""

from __future__ import annotations

import os
import subprocess
import sys

from omnicohort.cohort import Cohort
from omnicohort.plans import questions


def run(*args: str) -> list[str]:
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run(
        [sys.executable, "-m", "omnicohort", *args], capture_output=True, text=True, env=env,
        timeout=600, check=True,
    )
    return [line for line in out.stdout.splitlines() if line]


def test_load_then_query(spark, sf0001, scratch_dir):
    ds = os.path.join(scratch_dir, "ds")
    counts = dict(line.split("\t") for line in run("load", sf0001, ds))
    assert set(counts) == {"subject", "sample", "visits", "abundance", "annotation", "rejects"}
    assert int(counts["subject"]) == Cohort(spark, sf0001).subject.count()
    lines = run("query", "7", ds)
    expected = [f"{r.pathway}\t{r.annotation_count}" for r in questions.pathway_counts_in(Cohort(spark, sf0001)).collect()]
    assert lines == expected
