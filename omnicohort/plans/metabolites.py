"""Metabolite annotation views and peak-to-compound translations of metabolome values.

Annotation is a small mapping (peaks to names, KEGG IDs and pathways) that does not grow with
the cohort, while metabolome facts do. Facts are first reduced per (sample, peak), then joined
to the de-duplicated mapping, so repeated annotation lines never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.functions import is_finite


# -- per-peak KEGG sets ----------------------------------------------------------------
def peak_kegg_sets_in(tables) -> DataFrame:
    a = tables.annotation
    return a.groupBy("peak_id").agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_set(F.when(F.col("kegg_id") != "", F.col("kegg_id")))).alias(
            "kegg_ids"
        ),
    )


def peak_kegg_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per annotated peak: annotation rows and sorted distinct non-empty KEGG IDs."""
    return peak_kegg_sets_in(Cohort(spark, source_dir))


PEAK_KEGG_SETS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT peak_id, count(*) AS n_rows,
  coalesce(list_sort(list(DISTINCT kegg_id) FILTER (WHERE kegg_id <> '')), []) AS kegg_ids
FROM annotation GROUP BY 1"""
)


# -- chemical classes ------------------------------------------------------------------
def chemical_class_counts_in(tables) -> DataFrame:
    return tables.annotation.groupBy("chemical_class").agg(
        F.count("*").alias("n_rows"), F.count_distinct("peak_id").alias("n_peaks")
    )


def chemical_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annotation rows and distinct peaks per chemical class ('' included)."""
    return chemical_class_counts_in(Cohort(spark, source_dir))


CHEMICAL_CLASS_COUNTS_SQL = (
    COHORT_TABLES_SQL
    + "SELECT chemical_class, count(*) AS n_rows, count(DISTINCT peak_id) AS n_peaks FROM annotation GROUP BY 1"
)


# -- pathways and measured peaks -------------------------------------------------------
def measured_peaks(tables) -> DataFrame:
    return tables.layer_abundance("metabolome").select(F.col("entity_id").alias("peak_id")).distinct()


def pathway_peak_counts_in(tables) -> DataFrame:
    a = tables.annotation.filter(F.col("pathway") != "")
    measured = measured_peaks(tables).withColumn("measured", F.lit(True))
    joined = a.join(measured, "peak_id", "left")
    return joined.groupBy("pathway").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("peak_id").alias("n_peaks"),
        F.count_distinct(F.when(F.col("measured"), F.col("peak_id"))).alias("n_measured_peaks"),
    )


def pathway_peak_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per non-empty pathway: annotation rows, peaks, and peaks measured in the metabolome."""
    return pathway_peak_counts_in(Cohort(spark, source_dir))


PATHWAY_PEAK_COUNTS_SQL = (
    COHORT_TABLES_SQL
    + """, m AS (SELECT DISTINCT entity_id FROM abundance WHERE layer = 'metabolome')
SELECT pathway, count(*) AS n_rows, count(DISTINCT peak_id) AS n_peaks,
  count(DISTINCT CASE WHEN peak_id IN (SELECT entity_id FROM m) THEN peak_id END) AS n_measured_peaks
FROM annotation WHERE pathway <> '' GROUP BY 1"""
)


# -- peak values translated to names, compounds and pathways ---------------------------
def _peak_max(tables) -> DataFrame:
    facts = tables.layer_abundance("metabolome").filter(is_finite("abundance"))
    return facts.groupBy("sample_id", F.col("entity_id").alias("peak_id")).agg(
        F.max("abundance").alias("peak_max")
    )


def _translate_max(tables, key: str) -> DataFrame:
    mapping = (
        tables.annotation.filter(F.col(key) != "").select("peak_id", key).distinct()
    )
    linked = _peak_max(tables).join(mapping, "peak_id")
    # (sample, peak) is unique after the per-peak reduction and the mapping is distinct,
    # so a plain count is the number of distinct linked peaks.
    return linked.groupBy("sample_id", key).agg(
        F.count("*").alias("n_peaks"), F.max("peak_max").alias("max_abundance")
    )


def metabolite_abundance_in(tables) -> DataFrame:
    return _translate_max(tables, "metabolite_name")


def metabolite_abundance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sample and metabolite name: linked peaks and the largest linked value."""
    return metabolite_abundance_in(Cohort(spark, source_dir))


def kegg_abundance_by_sample_in(tables) -> DataFrame:
    return _translate_max(tables, "kegg_id")


def kegg_abundance_by_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sample and KEGG compound: linked peaks and the largest linked value."""
    return kegg_abundance_by_sample_in(Cohort(spark, source_dir))


def _translate_sql(key: str) -> str:
    return (
        COHORT_TABLES_SQL
        + f"""SELECT a.sample_id, n.{key}, count(DISTINCT a.entity_id) AS n_peaks, max(a.abundance) AS max_abundance
FROM abundance a JOIN annotation n ON a.entity_id = n.peak_id
WHERE a.layer = 'metabolome' AND a.abundance IS NOT NULL AND isfinite(a.abundance) AND n.{key} <> ''
GROUP BY 1, 2"""
    )


METABOLITE_ABUNDANCE_SQL = _translate_sql("metabolite_name")
KEGG_ABUNDANCE_BY_SAMPLE_SQL = _translate_sql("kegg_id")


def pathway_abundance_by_sample_in(tables) -> DataFrame:
    facts = tables.layer_abundance("metabolome").filter(is_finite("abundance"))
    v = facts.groupBy("sample_id", F.col("entity_id").alias("peak_id")).agg(
        F.avg("abundance").alias("v")
    )
    members = tables.annotation.filter(F.col("pathway") != "").select("peak_id", "pathway").distinct()
    return v.join(members, "peak_id").groupBy("sample_id", "pathway").agg(
        F.count("*").alias("n_peaks"), F.sum("v").alias("total_abundance")
    )


def pathway_abundance_by_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sample and pathway: member peaks with a value and the sum of their cell means."""
    return pathway_abundance_by_sample_in(Cohort(spark, source_dir))


PATHWAY_ABUNDANCE_BY_SAMPLE_SQL = (
    COHORT_TABLES_SQL
    + """, v AS (SELECT sample_id, entity_id AS peak_id, avg(abundance) AS v FROM abundance
  WHERE layer = 'metabolome' AND abundance IS NOT NULL AND isfinite(abundance) GROUP BY 1, 2),
m AS (SELECT DISTINCT peak_id, pathway FROM annotation WHERE pathway <> '')
SELECT v.sample_id, m.pathway, count(*) AS n_peaks, sum(v.v) AS total_abundance
FROM v JOIN m ON v.peak_id = m.peak_id GROUP BY 1, 2"""
)
