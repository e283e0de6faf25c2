"""Approximate aggregates stay within their stated bounds, checked by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from omnicohort.cohort import Cohort
from omnicohort.functions import is_finite
from omnicohort.operators.matrices import subject_of
from omnicohort.plans import profiles


def test_quantiles_within_rank_error(spark, sf001):
    cohort = Cohort(spark, sf001)
    got = {(r.layer, r.entity_id): r for r in profiles.approx_entity_quantiles_in(cohort).collect()}
    values = (
        cohort.abundance.filter(is_finite("abundance"))
        .groupBy("layer", "entity_id")
        .agg(F.sort_array(F.collect_list("abundance")).alias("v"))
        .collect()
    )
    assert len(values) == len(got)
    for r in values:
        est = got[(r.layer, r.entity_id)]
        n = len(r.v)
        assert est.n == n
        for q, value in ((0.5, est.p50), (0.9, est.p90)):
            target = math.ceil(q * n)
            ok = [k for k in range(1, n + 1) if r.v[k - 1] == value and abs(k - target) <= 0.01 * n]
            assert ok, (r.layer, r.entity_id, q)


def test_distinct_subjects_within_five_percent(spark, sf001):
    cohort = Cohort(spark, sf001)
    est = {(r.layer, r.entity_id): r.approx_subjects
           for r in profiles.approx_subjects_per_entity_in(cohort).collect()}
    exact = (
        cohort.abundance.filter(is_finite("abundance"))
        .groupBy("layer", "entity_id")
        .agg(F.count_distinct(subject_of()).alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.layer, r.entity_id)] - r.n) <= 0.05 * r.n
