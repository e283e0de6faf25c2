"""De-identified releases: pseudonyms, small groups, and what the written files hold."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from omnicohort.cohort import Cohort
from omnicohort.plans import release
from tests.landing import write_landing
from tests.test_golden import T0


def test_pseudonyms_are_keyed_hashes(spark):
    for secret in ("invented for this test", "é" * 50):
        names = release.Pseudonyms(spark, secret)
        df = spark.createDataFrame([("S1", "S1-01"), ("", "-")], "a string, b string")
        keyed = lambda text: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()[:32]
        df = df.select("a", "b", names.subject(F.col("a")).alias("x"), names.sample(F.col("b")).alias("y"))
        for r in df.collect():
            assert r.x == keyed(f"subject:{r.a}") and r.y == f"{r.x}-{keyed(f'visit:{r.b}')}"
        plan = df._jdf.queryExecution().toString()
        assert secret not in plan and names._keys.first().inner_key.hex() not in plan.lower()


def test_release_holds_every_row_and_no_original_id(spark, sf0001, scratch_dir):
    cohort = Cohort(spark, sf0001)
    subjects = release.release_deidentified_to(cohort, f"{scratch_dir}/a", "invented secret", k=2).collect()
    ids = {r.subject_id for r in cohort.subject.collect()} | {r.subject_id for r in cohort.sample.collect()}
    assert len({r.pseudonym for r in subjects}) == len(subjects) == cohort.subject.count()
    written = {t: spark.read.parquet(f"{scratch_dir}/a/{t}") for t in ("sample", "abundance")}
    counts = lambda df, *by: Counter(r["count"] for r in df.groupBy(*by).count().collect())
    assert counts(written["abundance"], "layer", "sample_id") == counts(cohort.abundance, "layer", "sample_id")
    assert counts(written["sample"], "subject_id") == counts(cohort.sample, "subject_id")
    assert written["abundance"].join(written["sample"], "sample_id", "left_anti").count() == 0
    texts = {str(v) for p in Path(f"{scratch_dir}/a").rglob("*.parquet") for c in pq.read_table(p, partitioning=None).columns for v in c.unique().to_pylist()}
    assert not [t for t in texts if any(i and i in t for i in ids)]

    again = release.release_deidentified_to(cohort, f"{scratch_dir}/b", "invented secret", k=2).collect()
    other = release.release_deidentified_to(cohort, f"{scratch_dir}/c", "another secret", k=2).collect()
    assert sorted(map(str, again)) == sorted(map(str, subjects))
    assert not {r.pseudonym for r in other} & {r.pseudonym for r in subjects}


def test_small_groups_lose_their_traits(spark, scratch_dir):
    # Made-up subjects: a pair in their thirties, a pair without age or race, and two alone.
    lines = ["S1,A,F,31,20,NA,IR", "S2,A,F,39.9,20,NA,IS", "S3,unknown,M,NA,20,NA,IR", "S4,unknown,M,inf,20,NA,IR", "S5,A,F,40,20,NA,IR", "S6,a,F,35,20,NA,Unknown"]
    folder = write_landing(f"{scratch_dir}/landing", {"s.csv": ("subjects", "\n".join(["SubjectID,R,S,A,B,G,I", *lines]), T0)})
    got = release.release_deidentified_to(Cohort(spark, folder), f"{scratch_dir}/out", "invented secret", k=2).drop("pseudonym")
    assert Counter(map(tuple, got.collect())) == Counter(
        {(30, "F", "A", "IR"): 1, (30, "F", "A", "IS"): 1, (None, "M", None, "IR"): 2, (None, None, None, "IR"): 1, (None, None, None, None): 1}
    )
