"""Pathways in which more metabolite peaks differ between groups of subjects than chance explains."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.functions.statistics import false_discovery_rate, hypergeometric_tail
from omnicohort.plans.profiles import DIFFERENTIAL_ABUNDANCE_SQL, differential_abundance_in

# A Welch t statistic from which on a peak counts as changed.
MIN_T = 2.0


def pathway_enrichment_in(tables, min_t: float = MIN_T) -> DataFrame:
    """Per pathway: tested and changed peaks, the chance of as many changed ones, and that
    chance adjusted for the number of pathways.

    Only the comparison of groups reads facts. What follows has a row per peak and pathway,
    which doesn't grow with the cohort.
    """
    metabolome = SimpleNamespace(abundance=tables.layer_abundance("metabolome"), subject=tables.subject)
    peaks = differential_abundance_in(metabolome).filter("welch_t is not null")
    peaks = peaks.select(F.col("entity_id").alias("peak_id"), (F.abs("welch_t") >= F.lit(float(min_t))).alias("changed"))
    members = tables.annotation.filter("pathway <> ''").select("peak_id", "pathway").distinct()
    # One row per tested peak with its pathways, so that the totals count each peak once.
    tested = peaks.join(members.groupBy("peak_id").agg(F.collect_list("pathway").alias("pathways")), "peak_id")
    per_pathway = (
        tested.withColumn("pathway", F.explode("pathways"))
        .groupBy("pathway")
        .agg(F.count("*").alias("n_peaks"), F.count_if("changed").alias("n_changed"))
    )
    totals = tested.agg(F.count("*").alias("total"), F.count_if("changed").alias("marked"))
    chance = hypergeometric_tail(F.col("total"), F.col("marked"), F.col("n_peaks"), F.col("n_changed"))
    scored = per_pathway.join(F.broadcast(totals)).select("pathway", "n_peaks", "n_changed", chance.alias("p_value"))
    return false_discovery_rate(scored, "p_value", "q_value")


def pathway_enrichment_ir_is(spark: SparkSession, source_dir: str, min_t: float = MIN_T) -> DataFrame:
    """Pathways rich in peaks that differ between insulin-resistant and insulin-sensitive subjects."""
    return pathway_enrichment_in(Cohort(spark, source_dir), min_t)


# Reference SQL (DuckDB). The chance sums gamma functions' logarithms, term by term.
PATHWAY_ENRICHMENT_SQL = (
    COHORT_TABLES_SQL
    + ", compared AS ("
    + DIFFERENTIAL_ABUNDANCE_SQL
    + """), tested AS (
  SELECT DISTINCT c.entity_id, a.pathway, abs(c.welch_t) >= 2 AS changed FROM compared c JOIN annotation a ON a.peak_id = c.entity_id
  WHERE c.layer = 'metabolome' AND c.welch_t IS NOT NULL AND a.pathway <> ''),
totals AS (SELECT count(*) AS total, count(*) FILTER (WHERE changed) AS marked FROM (SELECT DISTINCT entity_id, changed FROM tested)),
paths AS (SELECT pathway, count(*) AS n, count(*) FILTER (WHERE changed) AS x FROM tested GROUP BY 1),
terms AS (SELECT *, unnest(range(greatest(x, n + marked - total), least(n, marked) + 1)) AS i FROM paths, totals),
chances AS (
  SELECT pathway, n, x, CASE WHEN x = 0 THEN 1.0 ELSE least(1.0, sum(exp(
    lgamma(marked + 1) - CASE WHEN i > 0 THEN lgamma(i + 1) ELSE 0 END - lgamma(marked - i + 1)
    + lgamma(total - marked + 1) - lgamma(n - i + 1) - lgamma(total - marked - n + i + 1)
    - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1)))) END AS p
  FROM terms GROUP BY 1, 2, 3)
SELECT a.pathway, a.n AS n_peaks, a.x AS n_changed, a.p AS p_value,
  (SELECT min(b.p * (SELECT count(*) FROM chances) / (SELECT count(*) FROM chances c WHERE c.p <= b.p)) FROM chances b WHERE b.p >= a.p) AS q_value
FROM chances a"""
)
