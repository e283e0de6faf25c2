"""Queries that expose the loaders: cleaned tables, rejects and per-file load audits.

Every function takes ``(spark, source_dir)`` and reads the landing tables found there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.functions import is_number, number_value, rstrip_line, split_keep_empty
from omnicohort.functions import sql_text as q
from omnicohort.operators import matrices
from omnicohort.sources import lines as src


# -- cleaned tables --------------------------------------------------------------------
def load_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed subject table: sentinels nulled; malformed, unparseable or duplicated
    subjects rejected."""
    return Cohort(spark, source_dir).subject


def load_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct sample ID of accepted matrix lines, split into subject and visit."""
    return Cohort(spark, source_dir).sample


def load_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One visit per sample, linked to its subject."""
    return Cohort(spark, source_dir).visits


def load_abundance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long fact table melted from the three matrices."""
    return Cohort(spark, source_dir).abundance


def load_annotation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annotations exploded to one row per metabolite name, IDs aligned by position."""
    return Cohort(spark, source_dir).annotation


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every refused data line with its source, position, reason and original text."""
    return Cohort(spark, source_dir).rejects


LOAD_SUBJECT_SQL = COHORT_TABLES_SQL + "SELECT * FROM subject"
LOAD_SAMPLE_SQL = COHORT_TABLES_SQL + "SELECT * FROM sample"
LOAD_VISITS_SQL = COHORT_TABLES_SQL + "SELECT * FROM visits"
LOAD_ABUNDANCE_SQL = COHORT_TABLES_SQL + "SELECT * FROM abundance"
LOAD_ANNOTATION_SQL = COHORT_TABLES_SQL + "SELECT * FROM annotation"
LOAD_REJECTS_SQL = COHORT_TABLES_SQL + "SELECT * FROM rejects"


# -- reject summary --------------------------------------------------------------------
def reject_summary_in(tables) -> DataFrame:
    # Rejects hold each (file, line_no) once, so a row count is the distinct line count.
    return tables.rejects.groupBy("source", "reason").agg(F.count("*").alias("n_lines"))


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines per source and reason."""
    return reject_summary_in(Cohort(spark, source_dir))


REJECT_SUMMARY_SQL = (
    COHORT_TABLES_SQL
    + "SELECT source, reason, count(DISTINCT (file, line_no)) AS n_lines FROM rejects GROUP BY 1, 2"
)


# -- insert-if-absent test between two matrices ----------------------------------------
def new_samples(
    spark: SparkSession,
    source_dir: str,
    incoming: str = "transcriptome",
    existing: str = "metabolome",
) -> DataFrame:
    """Samples on accepted lines of ``incoming`` that no accepted line of ``existing`` has."""
    cohort = Cohort(spark, source_dir)
    inc = matrices.accepted(cohort.layer_lines(incoming)).select("sample_id").distinct()
    old = matrices.accepted(cohort.layer_lines(existing)).select("sample_id").distinct()
    fresh = inc.join(old, "sample_id", "left_anti")
    return fresh.select(
        "sample_id",
        matrices.subject_of().alias("subject_id"),
        matrices.visit_of().alias("visit_id"),
    )


NEW_SAMPLES_SQL = (
    COHORT_TABLES_SQL
    + """SELECT sample_id, split_part(sample_id, '-', 1) AS subject_id, split_part(sample_id, '-', 2) AS visit_id
FROM (SELECT DISTINCT sample_id FROM accepted_lines WHERE layer = 'transcriptome'
      EXCEPT SELECT sample_id FROM accepted_lines WHERE layer = 'metabolome')"""
)


# -- header entities -------------------------------------------------------------------
def matrix_header_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity columns named in each matrix file's header, with positions and repeats.

    The per-header repeat count is a window over ``(file, entity_id)``; the lines are
    already hash-partitioned by file, so the window only sorts.
    """
    cohort = Cohort(spark, source_dir)
    frames = []
    for source in src.MATRICES:
        headers = src.header_lines(cohort.unique_lines(source), source)
        frames.append(
            headers.select(
                F.lit(source.name).alias("layer"),
                "file",
                F.posexplode("header").alias("pos", "entity_id"),
            ).filter(F.col("pos") >= 1)
        )
    entities = matrices.union_all(frames)
    w = Window.partitionBy("file", "entity_id")
    return entities.select(
        "layer",
        "file",
        F.col("pos").cast("int").alias("pos"),
        "entity_id",
        F.count("*").over(w).cast("int").alias("n_in_header"),
    )


MATRIX_HEADER_ENTITIES_SQL = (
    COHORT_TABLES_SQL
    + """, hdr AS (
  SELECT 'transcriptome' AS layer, * FROM transcriptome_header UNION ALL
  SELECT 'proteome', * FROM proteome_header UNION ALL SELECT 'metabolome', * FROM metabolome_header),
ent AS (SELECT layer, file, i AS pos, header[i + 1] AS entity_id
        FROM (SELECT layer, file, header, unnest(range(1, len(header))) AS i FROM hdr))
SELECT layer, file, CAST(pos AS INTEGER) AS pos, entity_id,
  CAST(count(*) OVER (PARTITION BY file, entity_id) AS INTEGER) AS n_in_header FROM ent"""
)


# -- numeric tokens --------------------------------------------------------------------
def numeric_token_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct matrix cell text, classified as number or not, with its value.

    Counting is a grouped aggregate with map-side combine, so very common tokens such as
    ``NA`` or ``0`` are reduced on each partition before the shuffle.
    """
    cells = matrices.melt_cells(Cohort(spark, source_dir).accepted_matrix_lines)
    counts = cells.groupBy(F.col("cell").alias("token")).agg(F.count("*").alias("n_cells"))
    return counts.select(
        "token",
        is_number("token").alias("is_number"),
        number_value("token").alias("value"),
        "n_cells",
    )


NUMERIC_TOKEN_PARSE_SQL = (
    COHORT_TABLES_SQL
    + f"""SELECT cell AS token, {q.is_number("cell")} AS is_number, {q.number_value("cell")} AS value,
  count(*) AS n_cells FROM cells GROUP BY cell"""
)


# -- category values -------------------------------------------------------------------
def category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw race, sex and insulin-status texts of seven-field subject lines, with counts."""
    data = src.data_lines(Cohort(spark, source_dir).unique_lines(src.SUBJECTS), src.SUBJECTS)
    seven = data.filter(F.size("fields") == 7)
    pairs = seven.select(
        F.explode(
            F.array(
                F.struct(F.lit("race").alias("column_name"), F.get("fields", 1).alias("value")),
                F.struct(F.lit("sex").alias("column_name"), F.get("fields", 2).alias("value")),
                F.struct(
                    F.lit("insulin_status").alias("column_name"), F.get("fields", 6).alias("value")
                ),
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    return pairs.groupBy("column_name", "value").agg(F.count("*").alias("n_lines"))


CATEGORY_VALUE_COUNTS_SQL = (
    COHORT_TABLES_SQL
    + """, seven AS (SELECT fields FROM subject_data WHERE len(fields) = 7)
SELECT column_name, value, count(*) AS n_lines FROM (
  SELECT 'race' AS column_name, fields[2] AS value FROM seven UNION ALL
  SELECT 'sex', fields[3] FROM seven UNION ALL
  SELECT 'insulin_status', fields[7] FROM seven) GROUP BY 1, 2"""
)


# -- per-file load report --------------------------------------------------------------
def file_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: data lines, accepted and rejected lines and header width.

    All of a source's steps share the landing lines' partitioning by file, so the per-file
    aggregates and their join add no exchange beyond the first one.
    """
    cohort = Cohort(spark, source_dir)
    classified = {
        src.SUBJECTS.name: cohort.subject_lines,
        src.ANNOTATION.name: cohort.annotation_lines,
    }
    for layer in src.LAYERS:
        classified[layer] = cohort.layer_lines(layer)
    frames = []
    for source in src.ALL_SOURCES:
        unique = cohort.unique_lines(source)
        files = unique.groupBy("file").agg(
            F.min("received_at").alias("received_at"),
            F.max(
                F.when(
                    F.col("line_no") == 0,
                    F.size(split_keep_empty(rstrip_line("line"), source.delimiter)),
                )
            )
            .cast("int")
            .alias("n_header_fields"),
        )
        counts = classified[source.name].groupBy("file").agg(
            F.count("*").alias("n_data_lines"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        )
        report = files.join(counts, "file", "left").select(
            F.lit(source.name).alias("source"),
            "file",
            "received_at",
            F.coalesce("n_data_lines", F.lit(0)).cast("bigint").alias("n_data_lines"),
            F.coalesce("n_accepted", F.lit(0)).cast("bigint").alias("n_accepted"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
            "n_header_fields",
        )
        frames.append(report)
    return matrices.union_all(frames)


def _file_report_sql(source: str, unique: str, classified: str, delim: str) -> str:
    return f"""SELECT '{source}' AS source, f.file, timezone('UTC', f.received_at) AS received_at,
  coalesce(c.n_data_lines, 0) AS n_data_lines, coalesce(c.n_accepted, 0) AS n_accepted,
  coalesce(c.n_rejected, 0) AS n_rejected, f.n_header_fields
FROM (SELECT file, min(received_at) AS received_at,
        CAST(max(CASE WHEN line_no = 0 THEN len(string_split({q.rstrip("line")}, {delim})) END) AS INTEGER)
          AS n_header_fields
      FROM {unique} GROUP BY file) f
LEFT JOIN (SELECT file, count(*) AS n_data_lines, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
             count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected FROM {classified} GROUP BY file) c
ON f.file = c.file"""


FILE_LOAD_REPORT_SQL = COHORT_TABLES_SQL + "\nUNION ALL\n".join(
    [
        _file_report_sql("subjects", "subject_unique", "subject_classified", "','"),
        _file_report_sql("transcriptome", "transcriptome_unique", "transcriptome_classified", "chr(9)"),
        _file_report_sql("proteome", "proteome_unique", "proteome_classified", "chr(9)"),
        _file_report_sql("metabolome", "metabolome_unique", "metabolome_classified", "chr(9)"),
        _file_report_sql("annotation", "annotation_unique", "annotation_classified", "','"),
    ]
)


# -- entity missingness ----------------------------------------------------------------
def entity_missingness_in(cohort: Cohort) -> DataFrame:
    """Per layer and entity: delivered cells and how many hold no usable number.

    A cell is every header position past the sample ID of an accepted line. It is missing
    when it lies past the end of a short line, is not a number (``NA``, junk, empty), or is
    ``nan``. Counting is a grouped aggregate, pre-aggregated on each partition.
    """
    cells = matrices.melt_cells(cohort.accepted_matrix_lines, keep_absent=True)
    usable = is_number("cell") & number_value("cell").isNotNull()
    agg = cells.groupBy("layer", "entity_id").agg(
        F.count("*").alias("n_cells"),
        F.count(F.when(~usable, 1)).alias("n_missing"),
    )
    return agg.select(
        "layer", "entity_id", "n_cells", "n_missing",
        (F.col("n_missing") / F.col("n_cells")).alias("missing_share"),
    )


def entity_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_missingness_in(Cohort(spark, source_dir))


ENTITY_MISSINGNESS_SQL = (
    COHORT_TABLES_SQL
    + f""", all_cells AS (
  SELECT layer, header[i + 1] AS entity_id, fields[i + 1] AS cell
  FROM (SELECT layer, fields, header, unnest(range(1, len(header))) AS i FROM accepted_lines))
SELECT layer, entity_id, count(*) AS n_cells,
  count(*) FILTER (WHERE cell IS NULL OR {q.number_value("cell")} IS NULL) AS n_missing,
  count(*) FILTER (WHERE cell IS NULL OR {q.number_value("cell")} IS NULL) / count(*) AS missing_share
FROM all_cells GROUP BY 1, 2"""
)
