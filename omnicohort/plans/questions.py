"""The nine named cohort questions and the age/BMI density grid.

Each question has two forms: ``<name>_in(tables, ...)`` runs over any object exposing the
cleaned tables (a ``Cohort`` built from landing lines or a ``Dataset`` read from a
written dataset), and ``<name>(spark, source_dir, ...)`` builds the tables from a folder of
landing tables. The constants from the original questions are the parameter defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.functions import is_finite
from omnicohort.operators.matrices import subject_of

# Default peaks of the KEGG question: four metabolome peak IDs.
DEFAULT_PEAKS = (
    "nHILIC_121.0505_3.5",
    "nHILIC_130.0872_6.3",
    "nHILIC_133.0506_2.3",
    "nHILIC_133.0506_4.4",
)


# -- 1: subjects older than a threshold ------------------------------------------------
def older_subjects_in(tables, threshold: float = 70.0) -> DataFrame:
    s = tables.subject
    return s.filter(F.col("age") > F.lit(float(threshold))).select("subject_id", "age")


def older_subjects(spark: SparkSession, source_dir: str, threshold: float = 70.0) -> DataFrame:
    """Subjects strictly older than ``threshold``, with their age."""
    return older_subjects_in(Cohort(spark, source_dir), threshold)


OLDER_SUBJECTS_SQL = COHORT_TABLES_SQL + "SELECT subject_id, age FROM subject WHERE age > 70"


# -- 2: female subjects with a normal BMI, by ID descending ----------------------------
def bmi_range_in(tables, sex: str = "F", low: float = 18.5, high: float = 24.9) -> DataFrame:
    s = tables.subject
    return (
        s.filter((F.col("sex") == sex) & F.col("bmi").between(float(low), float(high)))
        .select("subject_id")
        .orderBy(F.col("subject_id").desc())
    )


def bmi_range(
    spark: SparkSession, source_dir: str, sex: str = "F", low: float = 18.5, high: float = 24.9
) -> DataFrame:
    """Subjects of one sex whose BMI lies in ``[low, high]``, ordered by ID descending."""
    return bmi_range_in(Cohort(spark, source_dir), sex, low, high)


BMI_RANGE_SQL = (
    COHORT_TABLES_SQL
    + "SELECT subject_id FROM subject WHERE sex = 'F' AND bmi BETWEEN 18.5 AND 24.9 "
    + "ORDER BY subject_id DESC"
)


# -- 3: visits of one subject ----------------------------------------------------------
def subject_visits_in(tables, subject: str = "ZNQOVZV") -> DataFrame:
    return tables.visits.filter(F.col("subject_id") == subject).select("visit_id")


def subject_visits(spark: SparkSession, source_dir: str, subject: str = "ZNQOVZV") -> DataFrame:
    """Visit IDs recorded for one subject, verbatim."""
    return subject_visits_in(Cohort(spark, source_dir), subject)


SUBJECT_VISITS_SQL = COHORT_TABLES_SQL + "SELECT visit_id FROM visits WHERE subject_id = 'ZNQOVZV'"


# -- 4: subjects of one status measured in one layer -----------------------------------
def subjects_with_layer_in(tables, status: str = "IR", layer: str = "metabolome") -> DataFrame:
    # The subject of a fact is the text before the '-' of its sample ID, so the sample table
    # is not needed. Deduplicating subjects before the semi join collapses a subject with
    # very many facts on the map side.
    measured = (
        tables.layer_abundance(layer).select(subject_of().alias("subject_id")).distinct()
    )
    subjects = tables.subject.filter(F.col("insulin_status") == status)
    return subjects.join(measured, "subject_id", "left_semi").select("subject_id").distinct()


def subjects_with_layer(
    spark: SparkSession, source_dir: str, status: str = "IR", layer: str = "metabolome"
) -> DataFrame:
    """Subjects of one insulin status with at least one fact in ``layer``."""
    return subjects_with_layer_in(Cohort(spark, source_dir), status, layer)


SUBJECTS_WITH_LAYER_SQL = (
    COHORT_TABLES_SQL
    + """SELECT DISTINCT s.subject_id FROM subject s
JOIN sample p ON s.subject_id = p.subject_id
JOIN abundance a ON a.sample_id = p.sample_id AND a.layer = 'metabolome'
WHERE s.insulin_status = 'IR'"""
)


# -- 5: KEGG IDs of a set of peaks -----------------------------------------------------
def peak_kegg_ids_in(tables, peaks: Sequence[str] = DEFAULT_PEAKS) -> DataFrame:
    a = tables.annotation
    return a.filter(F.col("peak_id").isin(list(peaks))).select("kegg_id").distinct()


def peak_kegg_ids(
    spark: SparkSession, source_dir: str, peaks: Sequence[str] = DEFAULT_PEAKS
) -> DataFrame:
    """Distinct KEGG IDs annotated to the given peaks; ``''`` is a value."""
    return peak_kegg_ids_in(Cohort(spark, source_dir), peaks)


PEAK_KEGG_IDS_SQL = (
    COHORT_TABLES_SQL
    + "SELECT DISTINCT kegg_id FROM annotation WHERE peak_id IN ("
    + ", ".join(f"'{p}'" for p in DEFAULT_PEAKS)
    + ")"
)


# -- 6: age summary --------------------------------------------------------------------
def age_summary_in(tables) -> DataFrame:
    return tables.subject.agg(
        F.min("age").alias("min_age"), F.max("age").alias("max_age"), F.avg("age").alias("avg_age")
    )


def age_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: minimum, maximum and mean of the non-NULL ages."""
    return age_summary_in(Cohort(spark, source_dir))


AGE_SUMMARY_SQL = (
    COHORT_TABLES_SQL
    + "SELECT min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age FROM subject"
)


# -- 7: pathway annotation counts ------------------------------------------------------
def pathway_counts_in(tables, min_count: int = 10) -> DataFrame:
    a = tables.annotation
    return (
        a.filter(F.col("pathway") != "")
        .groupBy("pathway")
        .agg(F.count("*").alias("annotation_count"))
        .filter(F.col("annotation_count") >= int(min_count))
        .orderBy(F.col("annotation_count").desc(), F.col("pathway").asc())
    )


def pathway_counts(spark: SparkSession, source_dir: str, min_count: int = 10) -> DataFrame:
    """Non-empty pathways with at least ``min_count`` annotation rows, most first."""
    return pathway_counts_in(Cohort(spark, source_dir), min_count)


PATHWAY_COUNTS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT pathway, count(*) AS annotation_count FROM annotation WHERE pathway <> ''
GROUP BY pathway HAVING count(*) >= 10 ORDER BY annotation_count DESC, pathway ASC"""
)


# -- 8: highest abundance of one transcript for one subject ----------------------------
def max_abundance_in(tables, entity: str = "A1BG", subject: str = "ZOZOW1T") -> DataFrame:
    facts = tables.layer_abundance("transcriptome")
    return facts.filter(
        (F.col("entity_id") == entity) & F.col("sample_id").startswith(f"{subject}-")
    ).agg(F.max("abundance").alias("max_abundance"))


def max_abundance(
    spark: SparkSession, source_dir: str, entity: str = "A1BG", subject: str = "ZOZOW1T"
) -> DataFrame:
    """One row: the largest transcriptome value of ``entity`` over the subject's samples."""
    return max_abundance_in(Cohort(spark, source_dir), entity, subject)


MAX_ABUNDANCE_SQL = (
    COHORT_TABLES_SQL
    + """SELECT max(a.abundance) AS max_abundance FROM abundance a
JOIN sample p ON a.sample_id = p.sample_id
WHERE a.layer = 'transcriptome' AND a.entity_id = 'A1BG' AND p.subject_id = 'ZOZOW1T'"""
)


# -- 9: age and BMI pairs --------------------------------------------------------------
def age_bmi_in(tables) -> DataFrame:
    s = tables.subject
    return s.filter(F.col("age").isNotNull() & F.col("bmi").isNotNull()).select("age", "bmi")


def age_bmi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age and BMI of every subject having both; equal pairs stay separate rows."""
    return age_bmi_in(Cohort(spark, source_dir))


AGE_BMI_SQL = (
    COHORT_TABLES_SQL
    + "SELECT age, bmi FROM subject WHERE age IS NOT NULL AND bmi IS NOT NULL"
)


# -- age/BMI density grid --------------------------------------------------------------
def age_bmi_density_in(tables, age_width: float = 5.0, bmi_width: float = 2.0) -> DataFrame:
    """Plot-sized summary of the age-against-BMI scatter: pairs per grid cell.

    The grid has a bounded number of cells whatever the cohort size, so the result can be
    collected and drawn; the per-subject pairs never reach the driver.
    """
    pairs = age_bmi_in(tables).filter(is_finite("age") & is_finite("bmi"))
    return (
        pairs.select(
            F.floor(F.col("age") / float(age_width)).cast("bigint").alias("age_bin"),
            F.floor(F.col("bmi") / float(bmi_width)).cast("bigint").alias("bmi_bin"),
        )
        .groupBy("age_bin", "bmi_bin")
        .agg(F.count("*").alias("n"))
    )


def age_bmi_density(
    spark: SparkSession, source_dir: str, age_width: float = 5.0, bmi_width: float = 2.0
) -> DataFrame:
    return age_bmi_density_in(Cohort(spark, source_dir), age_width, bmi_width)


AGE_BMI_DENSITY_SQL = (
    COHORT_TABLES_SQL
    + """SELECT CAST(floor(age / 5.0) AS BIGINT) AS age_bin, CAST(floor(bmi / 2.0) AS BIGINT) AS bmi_bin,
  count(*) AS n FROM subject
WHERE age IS NOT NULL AND bmi IS NOT NULL AND isfinite(age) AND isfinite(bmi) GROUP BY 1, 2"""
)
