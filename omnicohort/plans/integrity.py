"""Integrity audits and delivery forensics: keys, orphans, duplicates, conflicts, drift.

Audits report and never filter. Reference checks reduce the child side to one row per key
value (with its row count) before the anti join, so a key carried by a huge share of the
rows costs one pre-aggregated row in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.functions import strip_line
from omnicohort.operators import matrices
from omnicohort.sources import lines as src


# -- primary keys ----------------------------------------------------------------------
def audit_primary_keys_in(cohort: Cohort) -> DataFrame:
    subject_keys = cohort.subject_lines.filter(F.size("fields") == 7).select(
        F.lit("subject").alias("table_name"), F.get("fields", 0).alias("key_value")
    )
    sample_keys = cohort.accepted_matrix_lines.select(
        F.col("layer").alias("table_name"), F.col("sample_id").alias("key_value")
    )
    keys = subject_keys.unionByName(sample_keys)
    return (
        keys.groupBy("table_name", "key_value")
        .agg(F.count("*").alias("n_lines"))
        .filter(F.col("n_lines") >= 2)
    )


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values carried by two or more lines where the schema declares them unique."""
    return audit_primary_keys_in(Cohort(spark, source_dir))


AUDIT_PRIMARY_KEYS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT table_name, key_value, count(*) AS n_lines FROM (
  SELECT 'subject' AS table_name, fields[1] AS key_value FROM subject_data WHERE len(fields) = 7
  UNION ALL SELECT layer, sample_id FROM accepted_lines)
GROUP BY 1, 2 HAVING count(*) >= 2"""
)


# -- foreign keys ----------------------------------------------------------------------
def _orphan_rows(relation: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    per_key = child.groupBy(F.col(child_key).alias("k")).agg(F.count("*").alias("n"))
    parents = parent.select(F.col(parent_key).alias("k")).distinct()
    orphans = per_key.join(parents, "k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orphan_rows")).select(
        F.lit(relation).alias("relation"), "n_orphan_rows"
    )


def audit_foreign_keys_in(tables) -> DataFrame:
    sample, visits, subject = tables.sample, tables.visits, tables.subject
    checks = [
        _orphan_rows("visits.subject_id", visits, "subject_id", subject, "subject_id"),
        _orphan_rows("sample.subject_id", sample, "subject_id", subject, "subject_id"),
        _orphan_rows("sample.visit_id", sample, "visit_id", visits, "visit_id"),
    ]
    for layer in src.LAYERS:
        checks.append(
            _orphan_rows(f"{layer}.sample_id", tables.layer_abundance(layer), "sample_id", sample, "sample_id")
        )
    checks.append(
        _orphan_rows(
            "annotation.peak_id",
            tables.annotation,
            "peak_id",
            tables.layer_abundance("metabolome"),
            "entity_id",
        )
    )
    return matrices.union_all(checks)


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan row counts for the seven declared references; always seven rows."""
    return audit_foreign_keys_in(Cohort(spark, source_dir))


AUDIT_FOREIGN_KEYS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT 'visits.subject_id' AS relation, count(*) AS n_orphan_rows FROM visits
  WHERE subject_id NOT IN (SELECT subject_id FROM subject)
UNION ALL SELECT 'sample.subject_id', count(*) FROM sample WHERE subject_id NOT IN (SELECT subject_id FROM subject)
UNION ALL SELECT 'sample.visit_id', count(*) FROM sample WHERE visit_id NOT IN (SELECT visit_id FROM visits)
UNION ALL SELECT 'transcriptome.sample_id', count(*) FROM abundance
  WHERE layer = 'transcriptome' AND sample_id NOT IN (SELECT sample_id FROM sample)
UNION ALL SELECT 'proteome.sample_id', count(*) FROM abundance
  WHERE layer = 'proteome' AND sample_id NOT IN (SELECT sample_id FROM sample)
UNION ALL SELECT 'metabolome.sample_id', count(*) FROM abundance
  WHERE layer = 'metabolome' AND sample_id NOT IN (SELECT sample_id FROM sample)
UNION ALL SELECT 'annotation.peak_id', count(*) FROM annotation
  WHERE peak_id NOT IN (SELECT entity_id FROM abundance WHERE layer = 'metabolome')"""
)


# -- orphan samples --------------------------------------------------------------------
def orphan_samples_in(cohort: Cohort) -> DataFrame:
    orphans = cohort.sample.join(cohort.subject.select("subject_id"), "subject_id", "left_anti")
    seen = (
        cohort.subject_lines.select(F.get("fields", 0).alias("subject_id"))
        .distinct()
        .withColumn("subject_rejected", F.lit(True))
    )
    return orphans.join(seen, "subject_id", "left").select(
        "sample_id",
        "subject_id",
        "visit_id",
        F.coalesce("subject_rejected", F.lit(False)).alias("subject_rejected"),
    )


def orphan_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples whose subject is not in the subject table, flagging rejected subjects."""
    return orphan_samples_in(Cohort(spark, source_dir))


ORPHAN_SAMPLES_SQL = (
    COHORT_TABLES_SQL
    + """SELECT sample_id, subject_id, visit_id,
  subject_id IN (SELECT fields[1] FROM subject_data) AS subject_rejected
FROM sample WHERE subject_id NOT IN (SELECT subject_id FROM subject)"""
)


# -- conflicting and duplicate facts ---------------------------------------------------
def conflicting_cells_in(tables) -> DataFrame:
    agg = tables.abundance.groupBy("layer", "sample_id", "entity_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("abundance").alias("n_values"),
        F.min("abundance").alias("min_abundance"),
        F.max("abundance").alias("max_abundance"),
    )
    return agg.filter(F.col("n_values") >= 2)


def conflicting_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells (layer, sample, entity) delivered with two or more distinct values."""
    return conflicting_cells_in(Cohort(spark, source_dir))


CONFLICTING_CELLS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT layer, sample_id, entity_id, count(*) AS n_rows, count(DISTINCT abundance) AS n_values,
  min(abundance) AS min_abundance, max(abundance) AS max_abundance
FROM abundance GROUP BY 1, 2, 3 HAVING count(DISTINCT abundance) >= 2"""
)


def distinct_abundance_in(tables) -> DataFrame:
    return tables.abundance.groupBy("layer", "sample_id", "entity_id", "abundance").agg(
        F.count("*").alias("n_copies")
    )


def distinct_abundance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate facts collapsed, with the number of copies."""
    return distinct_abundance_in(Cohort(spark, source_dir))


DISTINCT_ABUNDANCE_SQL = (
    COHORT_TABLES_SQL
    + "SELECT layer, sample_id, entity_id, abundance, count(*) AS n_copies FROM abundance GROUP BY ALL"
)


# -- delivery history ------------------------------------------------------------------
def sample_delivery_history_in(cohort: Cohort) -> DataFrame:
    acc = cohort.accepted_matrix_lines
    return acc.groupBy("layer", "sample_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file").alias("n_files"),
        F.count_distinct(strip_line("line")).alias("n_texts"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def sample_delivery_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer and sample: lines, files, distinct texts, first and last arrival."""
    return sample_delivery_history_in(Cohort(spark, source_dir))


SAMPLE_DELIVERY_HISTORY_SQL = (
    COHORT_TABLES_SQL
    + """SELECT layer, sample_id, count(*) AS n_lines, count(DISTINCT file) AS n_files,
  count(DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11))) AS n_texts,
  timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
FROM accepted_lines GROUP BY 1, 2"""
)


# -- header drift ----------------------------------------------------------------------
def matrix_schema_drift_in(cohort: Cohort) -> DataFrame:
    """Files whose header differs from their layer's usual header, in order or entity set.

    The usual header is found with aggregates only (count per text, the top count per layer,
    then the smallest text at that count), never a window over all of a layer's headers.
    The result has one row per layer and is broadcast on that bound.
    """
    frames = []
    for source in src.MATRICES:
        unique = cohort.unique_lines(source)
        frames.append(
            unique.filter(F.col("line_no") == 0).select(
                F.lit(source.name).alias("layer"),
                "file",
                src.rstrip_line("line").alias("text"),
            )
        )
    headers = matrices.union_all(frames)
    per_text = headers.groupBy("layer", "text").agg(F.count("*").alias("n_files"))
    top = per_text.groupBy("layer").agg(F.max("n_files").alias("n_files"))
    usual = (
        per_text.join(top, ["layer", "n_files"])
        .groupBy("layer")
        .agg(F.min("text").alias("usual_text"))
    )
    j = headers.join(F.broadcast(usual), "layer")
    mine, theirs = _header_entities(F.col("text")), _header_entities(F.col("usual_text"))
    return j.select(
        "layer",
        "file",
        (F.col("text") == F.col("usual_text")).alias("same_text"),
        (F.array_sort(mine) == F.array_sort(theirs)).alias("same_set"),
        F.size(F.array_except(theirs, mine)).cast("int").alias("n_missing"),
        F.size(F.array_except(mine, theirs)).cast("int").alias("n_extra"),
    )


def _header_entities(text):
    """Entity names of a header text: its tab fields after the sample column."""
    fields = F.split(text, "\t", -1)
    return F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))


def matrix_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return matrix_schema_drift_in(Cohort(spark, source_dir))


MATRIX_SCHEMA_DRIFT_SQL = (
    COHORT_TABLES_SQL
    + """, h AS (
  SELECT 'transcriptome' AS layer, file, rtrim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS text
    FROM transcriptome_unique WHERE line_no = 0 UNION ALL
  SELECT 'proteome', file, rtrim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11))
    FROM proteome_unique WHERE line_no = 0 UNION ALL
  SELECT 'metabolome', file, rtrim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11))
    FROM metabolome_unique WHERE line_no = 0),
c AS (SELECT layer, text, count(*) AS n FROM h GROUP BY 1, 2),
usual AS (SELECT layer, arg_min(text, (-n, text)) AS usual_text FROM c GROUP BY 1),
e AS (SELECT h.layer, h.file, h.text, u.usual_text,
        string_split(h.text, chr(9))[2:] AS mine, string_split(u.usual_text, chr(9))[2:] AS theirs
      FROM h JOIN usual u ON h.layer = u.layer)
SELECT layer, file, text = usual_text AS same_text, list_sort(mine) = list_sort(theirs) AS same_set,
  CAST(len(list_filter(list_distinct(theirs), lambda x: NOT list_contains(mine, x))) AS INTEGER) AS n_missing,
  CAST(len(list_filter(list_distinct(mine), lambda x: NOT list_contains(theirs, x))) AS INTEGER) AS n_extra
FROM e"""
)
