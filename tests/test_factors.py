"""Factor effects against a least squares fit of each entity, and t tails against an integral."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pytest
from omnicohort.plans.factors import FACTORS, entity_factor_effects_in


def integrated_tail(t: float, freedom: int) -> float:
    """Both tails of Student's t, by the midpoint rule over the angle with tangent t / sqrt(freedom)."""
    start = math.atan(abs(t) / math.sqrt(freedom))
    step = (math.pi / 2 - start) / 1_000_000
    density = np.cos(start + step * (np.arange(1_000_000) + 0.5)) ** (freedom - 1)
    log_scale = math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2) - math.log(math.pi) / 2
    return 2 * math.exp(log_scale) * float(density.sum()) * step


def test_effects_are_those_of_a_least_squares_fit(spark):
    draw = np.random.default_rng(4)
    subjects, facts, rows = [], [], {}
    for s in range(60):
        ir, male = s % 2, int(draw.integers(2))
        age, bmi = 40 + 15 * ir + float(draw.normal(0, 9)), 25 + 3 * ir + float(draw.normal(0, 2))
        subjects.append((f"S{s}", "MF"[1 - male], age, bmi, ("IS", "IR")[ir]))
        values = {"A": 3 * ir + 0.1 * age + draw.normal(), "B": 1e6 + draw.normal(), "FEW": 1.0 * s, "FLAT": 7.1, "EXACT": 2 * age - ir, "OLD": draw.normal()}
        for entity, v in values.items():
            # FEW has five subjects, and those of OLD are all insulin-resistant.
            if (entity != "FEW" or s < 5) and (entity != "OLD" or ir):
                facts.append(("proteome", f"S{s}-1", entity, float(v)))
                rows.setdefault(entity, []).append((1.0, age, bmi, male, ir, float(v)))
    # Made-up subjects that lack a factor take no part.
    subjects += [("X1", "F", None, 20.0, "IR"), ("X2", "f", 50.0, 20.0, "IR"), ("X3", "F", 50.0, float("inf"), "IR"), ("X4", "F", 50.0, 20.0, "unknown")]
    facts += [("proteome", f"X{k}-1", "A", 1e9) for k in range(1, 5)]
    tables = SimpleNamespace(
        subject=spark.createDataFrame(subjects, "subject_id string, sex string, age double, bmi double, insulin_status string"),
        abundance=spark.createDataFrame(facts, "layer string, sample_id string, entity_id string, abundance double"),
    )
    got = {(r.entity_id, r.factor): r for r in entity_factor_effects_in(tables).collect()}
    assert len(got) == 4 * 6
    for entity, data in rows.items():
        design, y = np.array(data)[:, :5], np.array(data)[:, 5]
        for k, factor in enumerate(FACTORS, 1):
            r = got[entity, factor]
            assert r.n == len(y)
            if entity in ("FEW", "OLD"):
                assert r.effect is None and r.t_stat is None and r.q_value is None
                continue
            fit = np.linalg.lstsq(design, y, rcond=None)[0]
            assert r.effect == pytest.approx(fit[k], rel=1e-5, abs=1e-7)
            if entity in ("FLAT", "EXACT"):
                assert r.t_stat is None and r.p_value is None
                continue
            residual = y - design @ fit
            error = np.sqrt(residual @ residual / (len(y) - 5) * np.linalg.inv(design.T @ design)[k, k])
            assert r.t_stat == pytest.approx(fit[k] / error, rel=1e-4)
            assert r.p_value == pytest.approx(integrated_tail(r.t_stat, len(y) - 5), rel=1e-6) and r.q_value >= r.p_value
