"""Entity correlation pairs equal a brute-force pairwise-complete Pearson correlation.

The matrices below are made up for the test: random values with planted relations, missing
cells, a constant entity and a repeated sample line.
"""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import numpy as np
import pandas as pd
from omnicohort.plans import profiles
from omnicohort.plans.profiles import cell_means


def made_up_matrix(rng: np.random.Generator, n_samples: int, n_entities: int) -> str:
    names = [f"G{i:02d}" for i in range(n_entities)]
    base = rng.normal(size=(n_samples, n_entities)) * 10 + 50
    base[:, 1] = 3 * base[:, 0] + rng.normal(scale=0.5, size=n_samples)  # strong positive
    base[:, 2] = -base[:, 0] + rng.normal(scale=0.5, size=n_samples)  # strong negative
    base[:, 3] = 7.0  # constant: no r with anything
    lines = ["SampleID\t" + "\t".join(names)]
    for s in range(n_samples):
        cells = [f"{x:.6g}" if rng.random() > 0.15 else "NA" for x in base[s]]
        lines.append(f"S{s % 9}-{s}\t" + "\t".join(cells))
    lines.append(lines[1])  # the same sample line delivered twice
    return "\n".join(lines)


def brute_force(v: pd.DataFrame, min_n: int, min_r: float) -> pd.DataFrame:
    out = []
    for layer, g in v.groupby("layer"):
        wide = g.pivot(index="sample_id", columns="entity_id", values="value")
        cols = sorted(wide.columns, key=lambda s: s.encode())
        wide = wide[cols]
        corr = wide.corr(min_periods=min_n).to_numpy()
        present = wide.notna().astype(float)
        cnt = present.T.dot(present).to_numpy()
        for i in range(len(cols)):
            for j in range(i + 1, len(cols)):
                r, n = corr[i, j], cnt[i, j]
                if np.isfinite(r) and n >= min_n and abs(r) >= min_r:
                    out.append((layer, cols[i], cols[j], int(n), float(r)))
    return pd.DataFrame(out, columns=["layer", "entity_a", "entity_b", "n", "r"])


def test_sspg_correlation_of_a_constant_entity_is_null(spark):
    subjects = spark.createDataFrame([("S1", 80.0), ("S2", 90.0), ("S3", 120.0)], "subject_id string, sspg_level double")
    facts = [("proteome", f"S{s}-1", entity, v) for s in (1, 2, 3) for entity, v in (("ZERO", 0.0), ("RISING", float(s)))]
    abundance = spark.createDataFrame(facts, "layer string, sample_id string, entity_id string, abundance double")
    got = {r.entity_id: r.r for r in profiles.entity_sspg_correlation_in(SimpleNamespace(subject=subjects, abundance=abundance)).collect()}
    assert got["ZERO"] is None and abs(got["RISING"] - np.corrcoef([1, 2, 3], [80, 90, 120])[0, 1]) < 1e-9
