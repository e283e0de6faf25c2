"""Cohort coverage: which subjects and samples were measured in which layers, and who they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.functions import finite_or_null, is_finite, leading_zero_stem
from omnicohort.operators.matrices import subject_of
from omnicohort.sources.lines import LAYERS


# -- samples delivered per subject and layer -------------------------------------------
def subject_layer_coverage_in(cohort: Cohort) -> DataFrame:
    delivered = cohort.accepted_matrix_lines.select("layer", "sample_id").distinct()
    per_layer = [
        F.count(F.when(F.col("layer") == layer, 1)).alias(f"n_{layer}") for layer in LAYERS
    ]
    return delivered.groupBy(subject_of().alias("subject_id")).agg(
        F.count_distinct("sample_id").alias("n_samples"), *per_layer
    )


def subject_layer_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject of the sample table: samples overall and per delivered layer."""
    return subject_layer_coverage_in(Cohort(spark, source_dir))


SUBJECT_LAYER_COVERAGE_SQL = (
    COHORT_TABLES_SQL
    + """, d AS (SELECT DISTINCT layer, sample_id FROM accepted_lines)
SELECT split_part(sample_id, '-', 1) AS subject_id, count(DISTINCT sample_id) AS n_samples,
  count(*) FILTER (WHERE layer = 'transcriptome') AS n_transcriptome,
  count(*) FILTER (WHERE layer = 'proteome') AS n_proteome,
  count(*) FILTER (WHERE layer = 'metabolome') AS n_metabolome
FROM d GROUP BY 1"""
)


# -- subjects measured in every layer --------------------------------------------------
def subjects_with_all_layers_in(tables) -> DataFrame:
    measured = tables.abundance.select(subject_of().alias("subject_id"), "layer").distinct()
    complete = (
        measured.groupBy("subject_id")
        .agg(F.count("*").alias("n_layers"))
        .filter(F.col("n_layers") == len(LAYERS))
    )
    return tables.subject.join(complete, "subject_id", "left_semi").select("subject_id").distinct()


def subjects_with_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known subjects with at least one fact in each of the three layers."""
    return subjects_with_all_layers_in(Cohort(spark, source_dir))


SUBJECTS_WITH_ALL_LAYERS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT DISTINCT subject_id FROM subject WHERE subject_id IN (
  SELECT split_part(sample_id, '-', 1) FROM abundance GROUP BY 1 HAVING count(DISTINCT layer) = 3)"""
)


# -- usable layers per sample ----------------------------------------------------------
def sample_layer_presence_in(tables) -> DataFrame:
    usable = tables.abundance.filter(is_finite("abundance")).select("sample_id", "layer").distinct()
    flags = usable.groupBy("sample_id").agg(
        *[F.max(F.col("layer") == layer).alias(f"has_{layer}") for layer in LAYERS]
    )
    joined = tables.sample.join(flags, "sample_id", "left")
    return joined.select(
        "sample_id",
        "subject_id",
        *[F.coalesce(F.col(f"has_{layer}"), F.lit(False)).alias(f"has_{layer}") for layer in LAYERS],
    )


def sample_layer_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sample: whether each layer holds at least one finite value."""
    return sample_layer_presence_in(Cohort(spark, source_dir))


SAMPLE_LAYER_PRESENCE_SQL = (
    COHORT_TABLES_SQL
    + """, u AS (SELECT DISTINCT sample_id, layer FROM abundance WHERE abundance IS NOT NULL AND isfinite(abundance))
SELECT s.sample_id, s.subject_id,
  EXISTS (SELECT 1 FROM u WHERE u.sample_id = s.sample_id AND u.layer = 'transcriptome') AS has_transcriptome,
  EXISTS (SELECT 1 FROM u WHERE u.sample_id = s.sample_id AND u.layer = 'proteome') AS has_proteome,
  EXISTS (SELECT 1 FROM u WHERE u.sample_id = s.sample_id AND u.layer = 'metabolome') AS has_metabolome
FROM sample s"""
)


# -- demographics ----------------------------------------------------------------------
def cohort_demographics_in(tables) -> DataFrame:
    return tables.subject.groupBy("sex", "insulin_status").agg(
        F.count("*").alias("n_subjects"),
        F.count("age").alias("n_with_age"),
        F.avg(finite_or_null("age")).alias("mean_age"),
        F.avg(finite_or_null("bmi")).alias("mean_bmi"),
        F.avg(finite_or_null("sspg_level")).alias("mean_sspg"),
    )


def cohort_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subject counts and mean age, BMI and SSPG by sex and insulin status."""
    return cohort_demographics_in(Cohort(spark, source_dir))


COHORT_DEMOGRAPHICS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT sex, insulin_status, count(*) AS n_subjects, count(age) AS n_with_age,
  avg(CASE WHEN isfinite(age) THEN age END) AS mean_age,
  avg(CASE WHEN isfinite(bmi) THEN bmi END) AS mean_bmi,
  avg(CASE WHEN isfinite(sspg_level) THEN sspg_level END) AS mean_sspg
FROM subject GROUP BY 1, 2"""
)


# -- visits ----------------------------------------------------------------------------
def visits_per_subject_in(tables) -> DataFrame:
    return tables.visits.groupBy("subject_id").agg(F.count("*").alias("n_visits"))


def visits_per_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded visits of every subject that has samples."""
    return visits_per_subject_in(Cohort(spark, source_dir))


VISITS_PER_SUBJECT_SQL = (
    COHORT_TABLES_SQL + "SELECT subject_id, count(*) AS n_visits FROM visits GROUP BY 1"
)


def visit_id_variants_in(tables) -> DataFrame:
    """Subjects whose visit IDs differ only by leading zeros.

    Each group holds the few visit texts of one subject that share a stem, so collecting
    them is bounded.
    """
    v = tables.visits.select("subject_id", "visit_id", leading_zero_stem("visit_id").alias("stem"))
    groups = v.groupBy("subject_id", "stem").agg(
        F.array_sort(F.collect_set("visit_id")).alias("visit_ids")
    )
    return groups.filter(F.size("visit_ids") >= 2)


def visit_id_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_id_variants_in(Cohort(spark, source_dir))


VISIT_ID_VARIANTS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT subject_id, stem, list_sort(list(DISTINCT visit_id)) AS visit_ids FROM (
  SELECT subject_id, visit_id, regexp_replace(visit_id, '^0+', '') AS stem FROM visits)
GROUP BY 1, 2 HAVING count(DISTINCT visit_id) >= 2"""
)
