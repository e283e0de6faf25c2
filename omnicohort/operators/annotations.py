"""Metabolite annotation lines: one row per metabolite name, IDs aligned by position.

A line needs exactly six comma fields: peak ID, names, KEGG IDs, HMDB IDs, chemical class and
pathway. Names, KEGG and HMDB IDs are ``|``-separated lists aligned by position. The names
drive the explode: the i-th name takes the i-th KEGG and HMDB ID, or ``''`` when that list is
shorter; surplus IDs are dropped. One trailing ``(digits)`` is removed from each name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicohort.functions import PIPE, drop_count_suffix, split_keep_empty
from omnicohort.functions import sql_text as q
from omnicohort.operators import reasons
from omnicohort.sources.lines import ANNOTATION, data_lines

N_FIELDS = 6


def classify_annotation_lines(unique: DataFrame) -> DataFrame:
    data = data_lines(unique, ANNOTATION)
    reason = F.when(F.size("fields") != N_FIELDS, F.lit(reasons.FIELD_COUNT))
    return data.select(
        "file", "line_no", "line", "received_at", "fields", reason.alias("reason")
    )


def annotation_table(classified: DataFrame) -> DataFrame:
    ok = classified.filter(F.col("reason").isNull())
    lists = ok.select(
        F.get(F.col("fields"), 0).alias("peak_id"),
        split_keep_empty(F.get(F.col("fields"), 1), PIPE).alias("names"),
        split_keep_empty(F.get(F.col("fields"), 2), PIPE).alias("kegg"),
        split_keep_empty(F.get(F.col("fields"), 3), PIPE).alias("hmdb"),
        F.get(F.col("fields"), 4).alias("chemical_class"),
        F.get(F.col("fields"), 5).alias("pathway"),
    )
    # arrays_zip pads the shorter lists with NULL; rows past the last name are padding.
    items = lists.select(
        "peak_id",
        F.explode(F.arrays_zip("names", "kegg", "hmdb")).alias("item"),
        "chemical_class",
        "pathway",
    ).filter(F.col("item.names").isNotNull())
    return items.select(
        "peak_id",
        drop_count_suffix(F.col("item.names")).alias("metabolite_name"),
        F.coalesce(F.col("item.kegg"), F.lit("")).alias("kegg_id"),
        F.coalesce(F.col("item.hmdb"), F.lit("")).alias("hmdb_id"),
        "chemical_class",
        "pathway",
    )


def annotation_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        F.lit(ANNOTATION.name).alias("source"), "file", "line_no", "reason", "line"
    )


# Reference SQL (DuckDB): common table expressions giving ``annotation_classified`` and the
# exploded ``annotation`` table from ``annotation_lines``.
ANNOTATION_TABLE_SQL = f"""
{q.unique_lines("annotation_lines", "annotation_unique")},
annotation_classified AS (
  SELECT file, line_no, line, received_at, fields,
    CASE WHEN len(fields) <> 6 THEN 'field_count' END AS reason
  FROM (SELECT *, string_split({q.strip("line")}, ',') AS fields FROM annotation_unique
        WHERE line_no > 0 AND {q.strip("line")} <> '')),
annotation AS (
  SELECT peak_id, regexp_replace(names[i], '\\([0-9]+\\)$', '') AS metabolite_name,
    coalesce(kegg[i], '') AS kegg_id, coalesce(hmdb[i], '') AS hmdb_id, chemical_class, pathway
  FROM (SELECT fields[1] AS peak_id, string_split(fields[2], '|') AS names,
          string_split(fields[3], '|') AS kegg, string_split(fields[4], '|') AS hmdb,
          fields[5] AS chemical_class, fields[6] AS pathway,
          unnest(range(1, len(string_split(fields[2], '|')) + 1)) AS i
        FROM annotation_classified WHERE reason IS NULL))"""
