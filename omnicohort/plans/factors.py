"""The effects of insulin resistance, age, BMI and sex on every entity, told apart.

Insulin-resistant subjects are older and heavier on average, so comparing group means mixes these
effects. Here each entity's subject means are fitted on all four factors at once.

A fit needs only how the factors and values vary together. Spark adds up these centred products in
one pass, whatever the number of subjects; what is left is a small system of equations for each
entity, solved in batches.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.cohort import Cohort
from omnicohort.functions import is_finite
from omnicohort.functions.statistics import false_discovery_rate, student_t_tails
from omnicohort.plans.profiles import subject_means

FACTORS = ("age", "bmi", "male", "ir")
PAIRS = tuple(combinations_with_replacement((*FACTORS, "u"), 2))
# A factor is a mix of the others if what is left of it falls below this share, and residuals
# or values below these shares of what they are computed from are rounding noise.
DEPENDENT = 1e-10
NO_RESIDUAL = 1e-12
NO_SPREAD = 1e-24


def _fit(batches):
    """Effect, t statistic and p-value of each factor, from the sums of every entity."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = lambda name: batch.column(name).to_numpy(zero_copy_only=False).astype(float)
        n, size = column("n"), column("size")
        products = np.zeros((len(n), 5, 5))
        for a, b in PAIRS:
            i, j = ((*FACTORS, "u").index(x) for x in (a, b))
            products[:, i, j] = products[:, j, i] = column(f"{a}_{b}")
        x, xy, yy = products[:, :4, :4], products[:, :4, 4], products[:, 4, 4]
        spread = np.sqrt(np.diagonal(x, axis1=1, axis2=2))
        scale = np.where(spread > 0, spread, 1)
        scaled = x / scale[:, :, None] / scale[:, None, :]
        solvable = (n >= 6) & (np.linalg.eigvalsh(scaled)[:, 0] > DEPENDENT)
        inverse = np.linalg.inv(np.where(solvable[:, None, None], scaled, np.eye(4))) / scale[:, :, None] / scale[:, None, :]
        effect = (inverse @ xy[:, :, None])[:, :, 0]
        residual, freedom = yy - (effect * xy).sum(1), np.maximum(n - 5, 1)
        varies = solvable & (yy > NO_SPREAD * size) & (residual > NO_RESIDUAL * yy)
        error = np.sqrt(np.where(varies, residual, 1)[:, None] / freedom[:, None] * np.diagonal(inverse, axis1=1, axis2=2))
        t = np.where(varies[:, None], effect / np.where(varies[:, None], error, 1), 0)
        p = student_t_tails(t.ravel(), np.repeat(freedom, 4))
        again = pa.array(np.repeat(np.arange(len(n)), 4))
        fitted = lambda values, known: pa.array(values.ravel(), mask=~np.repeat(known, 4))
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(again) for c in ("layer", "entity_id")),
                pa.array(list(FACTORS) * len(n)),
                batch.column("n").take(again),
                fitted(effect, solvable),
                fitted(t, varies),
                fitted(p, varies),
            ],
            names=["layer", "entity_id", "factor", "n", "effect", "t_stat", "p_value"],
        )


def entity_factor_effects_in(tables) -> DataFrame:
    known = is_finite("age") & is_finite("bmi") & F.col("sex").isin("F", "M") & F.col("insulin_status").isin("IR", "IS")
    subjects = tables.subject.filter(known).select(
        "subject_id", "age", "bmi", (F.col("sex") == "M").cast("double").alias("male"), (F.col("insulin_status") == "IR").cast("double").alias("ir")
    )
    n = F.count("*")
    together = [(n * F.covar_pop(a, b)).alias(f"{a}_{b}") for a, b in PAIRS]
    sums = subject_means(tables).join(subjects, "subject_id").groupBy("layer", "entity_id").agg(
        n.alias("n"), F.sum(F.col("u") * F.col("u")).alias("size"), *together
    )
    fits = sums.mapInArrow(_fit, "layer string, entity_id string, factor string, n long, effect double, t_stat double, p_value double")
    return false_discovery_rate(fits, "p_value", "q_value", "layer", "factor")


def entity_factor_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity and factor: its effect with the others held fixed, and how sure it is."""
    return entity_factor_effects_in(Cohort(spark, source_dir))
