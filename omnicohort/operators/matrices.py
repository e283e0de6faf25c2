"""Sample-by-entity matrices: line acceptance, the wide-to-long melt, samples and visits.

A matrix file is a header line (``SampleID`` then one entity ID per column) followed by one
line per sample. A data line is accepted when its file has a header, it has no more fields
than that header, and its first field (the sample ID) holds exactly one ``-``. The first
failing test names the reject reason: ``no_header``, ``field_count``, ``sample_id``.

The melt attaches each data line to its own file's header (files may order their columns
differently), then explodes the fields zipped with the header names.
Zipping before the explode matters: exploding the fields alone and looking the name up
afterwards would copy the whole header array into every output row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnicohort.functions import is_number, read_number, rstrip_line, split_keep_empty, strip_line
from omnicohort.functions import sql_text as q
from omnicohort.operators import reasons
from omnicohort.sources.lines import Source, data_lines, is_data_line


def classify_matrix_lines(unique: DataFrame, source: Source) -> DataFrame:
    """Data lines of one matrix with ``fields``, their file's ``header`` and ``reason``.

    The header is attached with a window over ``file``: the lines are already
    hash-partitioned by file, so this needs no exchange and reads the landing table once.
    A window group is one file's lines, a few hundred at most, and spills if it must.
    """
    header_text = F.max(F.when(F.col("line_no") == 0, F.col("line"))).over(Window.partitionBy("file"))
    with_header = unique.withColumn("header_text", header_text)
    data = data_lines(with_header, source).withColumn(
        "header",
        F.when(
            F.col("header_text").isNotNull(),
            split_keep_empty(rstrip_line("header_text"), source.delimiter),
        ),
    )
    sample_id = F.get(F.col("fields"), 0)
    reason = (
        F.when(F.col("header").isNull(), F.lit(reasons.NO_HEADER))
        .when(F.size("fields") > F.size("header"), F.lit(reasons.FIELD_COUNT))
        .when(F.size(split_keep_empty(sample_id, "-")) != 2, F.lit(reasons.SAMPLE_ID))
    )
    return data.select(
        F.lit(source.name).alias("layer"),
        "file",
        "line_no",
        "line",
        "received_at",
        "fields",
        "header",
        sample_id.alias("sample_id"),
        reason.alias("reason"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def accepted_by_sample(lines: list[tuple[Source, DataFrame]], tasks: int, key: str = "sample_id") -> DataFrame:
    """Accepted lines of landing tables, as ``accepted`` gives them, with all lines of a sample in one task.

    With ``key`` as ``subject_id`` all lines of a subject share a task, and have that column too.

    A line is far smaller than its facts, so it is the line that moves: steps on the cells of a
    sample then need no exchange. Copies of a line name the same sample and meet there. Files
    share a few column layouts, which are broadcast once each.
    """
    parts = [raw.withColumn("layer", F.lit(source.name)) for source, raw in lines]
    headers = union_all([part.filter(F.col("line_no") == 0) for part in parts])
    files = headers.groupBy("layer", "file").agg(F.max("line").alias("text")).select(
        "layer", "file", F.sha2(rstrip_line("text"), 256).alias("layout")
    )
    layouts = headers.select(rstrip_line("line").alias("text")).distinct().select(
        F.sha2("text", 256).alias("layout"), split_keep_empty("text", "\t").alias("header")
    )
    data = union_all([part.filter(is_data_line()) for part in parts]).withColumn(
        "sample_id", F.substring_index(strip_line("line"), "\t", 1)
    )
    ids = list(dict.fromkeys([key, "sample_id"]))
    unique = (
        data.filter(F.size(split_keep_empty("sample_id", "-")) == 2)
        .withColumn("subject_id", subject_of())
        .repartition(tasks, key)
        .groupBy(*ids, "layer", "file", "line_no", "line")
        .agg(F.min("received_at").alias("received_at"))
    )
    with_header = unique.join(F.broadcast(files), ["layer", "file"]).join(F.broadcast(layouts), "layout")
    return (
        with_header.withColumn("fields", split_keep_empty(strip_line("line"), "\t"))
        .filter(F.size("fields") <= F.size("header"))
        .select("layer", "file", "line_no", "line", "received_at", "fields", "header", *ids)
    )


def line_status(classified: DataFrame) -> DataFrame:
    """A narrow view of classified lines: keys, sample ID, reason, and text only if rejected.

    Samples, visits and rejects need no field or header arrays, so this view is cheap to
    keep while several tables are written from it.
    """
    return classified.select(
        "layer",
        "file",
        "line_no",
        "received_at",
        "sample_id",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )


def matrix_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        F.col("layer").alias("source"), "file", "line_no", "reason", "line"
    )


def melt_cells(accepted_lines: DataFrame, keep_absent: bool = False, ids: tuple[str, ...] = ("sample_id",)) -> DataFrame:
    """Every field at position >= 1 of accepted lines: ``layer``, ``ids``, ``pos, entity_id, cell``.

    Positions past the end of a short line are dropped, unless ``keep_absent`` asks for them
    with a NULL ``cell``; nothing else is filtered.
    """
    exploded = accepted_lines.select(
        "layer",
        *ids,
        F.posexplode(F.arrays_zip("fields", "header")).alias("pos", "cell"),
    )
    present = F.lit(True) if keep_absent else F.col("cell.fields").isNotNull()
    return exploded.filter((F.col("pos") >= 1) & present).select(
        "layer",
        *ids,
        "pos",
        F.col("cell.header").alias("entity_id"),
        F.col("cell.fields").alias("cell"),
    )


def melt(accepted_lines: DataFrame, ids: tuple[str, ...] = ("sample_id",)) -> DataFrame:
    """The long fact table: one row per number-valued field of an accepted line."""
    cells = melt_cells(accepted_lines, ids=ids)
    return cells.filter(is_number("cell")).select(
        "layer", *ids, "entity_id", read_number("cell").alias("abundance")
    )


def subject_of(sample_id_col: str = "sample_id"):
    """Subject part of a sample ID (text before the single ``-``)."""
    return F.substring_index(F.col(sample_id_col), "-", 1)


def visit_of(sample_id_col: str = "sample_id"):
    """Visit part of a sample ID (text after the single ``-``)."""
    return F.substring_index(F.col(sample_id_col), "-", -1)


def sample_table(accepted_lines: DataFrame) -> DataFrame:
    """One row per distinct sample ID of accepted lines, split into subject and visit."""
    ids = accepted_lines.select("sample_id").distinct()
    return ids.select(
        "sample_id", subject_of().alias("subject_id"), visit_of().alias("visit_id")
    )


def visits_table(sample: DataFrame) -> DataFrame:
    """One visit per sample; ``(subject_id, visit_id)`` identifies it."""
    return sample.select("visit_id", "subject_id")


def _layer_sql(layer: str) -> str:
    return f"""
{q.unique_lines(layer + "_lines", layer + "_unique")},
{layer}_header AS (
  SELECT file, string_split({q.rstrip("line")}, chr(9)) AS header FROM {layer}_unique WHERE line_no = 0),
{layer}_classified AS (
  SELECT '{layer}' AS layer, d.file, d.line_no, d.line, d.received_at, d.fields, h.header,
    d.fields[1] AS sample_id,
    CASE WHEN h.header IS NULL THEN 'no_header'
         WHEN len(d.fields) > len(h.header) THEN 'field_count'
         WHEN len(string_split(d.fields[1], '-')) <> 2 THEN 'sample_id' END AS reason
  FROM (SELECT *, string_split({q.strip("line")}, chr(9)) AS fields FROM {layer}_unique
        WHERE line_no > 0 AND {q.strip("line")} <> '') d
  LEFT JOIN {layer}_header h ON d.file = h.file)"""


# Reference SQL (DuckDB): common table expressions over the three matrix landing tables
# giving ``matrix_lines`` (classified data lines), ``accepted_lines``, ``sample``, ``visits``,
# ``cells`` (every field past the sample ID) and ``abundance``.
MATRIX_TABLES_SQL = ",".join(_layer_sql(layer) for layer in ("transcriptome", "proteome", "metabolome")) + f""",
matrix_lines AS (
  SELECT * FROM transcriptome_classified UNION ALL SELECT * FROM proteome_classified
  UNION ALL SELECT * FROM metabolome_classified),
accepted_lines AS (SELECT * FROM matrix_lines WHERE reason IS NULL),
sample AS (
  SELECT sample_id, split_part(sample_id, '-', 1) AS subject_id, split_part(sample_id, '-', 2) AS visit_id
  FROM (SELECT DISTINCT sample_id FROM accepted_lines)),
visits AS (SELECT visit_id, subject_id FROM sample),
cells AS (
  SELECT layer, sample_id, i AS pos, header[i + 1] AS entity_id, fields[i + 1] AS cell
  FROM (SELECT layer, sample_id, fields, header, unnest(range(1, len(fields))) AS i FROM accepted_lines)),
abundance AS (
  SELECT layer, sample_id, entity_id, {q.number_value("cell")} AS abundance
  FROM cells WHERE {q.is_number("cell")})"""
