"""Cleaning subject CSV lines into the typed ``subject`` table.

Rules, applied to each data line once:

* the stripped line must split into exactly seven comma fields (``field_count``);
* a subject ID carried by two or more seven-field lines rejects all of them
  (``duplicate_key``), so the result never depends on line or file order;
* age, BMI and SSPG are ``NA`` (NULL) or a number (``bad_number`` otherwise);
  ``nan`` reads as NULL and infinities stay;
* race ``unknown`` and insulin status ``Unknown`` become NULL; any other text is kept.

The duplicate test is a grouped count joined back on the subject ID rather than a window,
so that one very common ID is pre-aggregated map-side and its join partition can be split
by adaptive execution instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicohort.functions import is_number, number_value
from omnicohort.functions import sql_text as q
from omnicohort.operators import reasons
from omnicohort.sources.lines import SUBJECTS, data_lines

N_FIELDS = 7
# Category sentinels that mean "missing": race and insulin status, matched exactly.
RACE_MISSING = "unknown"
STATUS_MISSING = "Unknown"
# The numeric sentinel for a missing age, BMI or SSPG level.
NUMBER_MISSING = "NA"


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def numeric_field_ok(c: Column) -> Column:
    return (c == NUMBER_MISSING) | is_number(c)


def numeric_field_value(c: Column) -> Column:
    return F.when(c == NUMBER_MISSING, F.lit(None).cast("double")).otherwise(number_value(c))


def numbers_ok() -> Column:
    return numeric_field_ok(_field(3)) & numeric_field_ok(_field(4)) & numeric_field_ok(_field(5))


def classify_subject_lines(unique: DataFrame) -> DataFrame:
    """Data lines with ``fields`` and ``reason`` (NULL when the line is accepted)."""
    data = data_lines(unique, SUBJECTS).withColumn(
        "key", F.when(F.size("fields") == N_FIELDS, _field(0))
    )
    key_counts = (
        data.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count("*").alias("n_key"))
    )
    joined = data.join(key_counts, "key", "left")
    reason = (
        F.when(F.size("fields") != N_FIELDS, F.lit(reasons.FIELD_COUNT))
        .when(F.col("n_key") >= 2, F.lit(reasons.DUPLICATE_KEY))
        .when(~numbers_ok(), F.lit(reasons.BAD_NUMBER))
    )
    return joined.select(
        "file", "line_no", "line", "received_at", "fields", reason.alias("reason")
    )


def subject_row(fields: Column | None = None) -> list[Column]:
    """The seven typed subject columns from a seven-field array."""
    f = F.col("fields") if fields is None else fields

    def at(i: int) -> Column:
        # get() yields NULL past the end; plain indexing throws under ANSI mode, and the
        # optimizer may evaluate a projection before the filter that guards it.
        return F.get(f, i)

    return [
        at(0).alias("subject_id"),
        F.nullif(at(1), F.lit(RACE_MISSING)).alias("race"),
        at(2).alias("sex"),
        numeric_field_value(at(3)).alias("age"),
        numeric_field_value(at(4)).alias("bmi"),
        numeric_field_value(at(5)).alias("sspg_level"),
        F.nullif(at(6), F.lit(STATUS_MISSING)).alias("insulin_status"),
    ]


def subject_table(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*subject_row())


def subject_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        F.lit(SUBJECTS.name).alias("source"), "file", "line_no", "reason", "line"
    )


def upsert_candidates(unique: DataFrame) -> DataFrame:
    """Seven-field subject lines whose numbers pass, with their delivery order columns."""
    return (
        data_lines(unique, SUBJECTS)
        .filter((F.size("fields") == N_FIELDS) & numbers_ok())
        .select("received_at", "file", "line_no", *subject_row())
    )


def latest_per_subject(candidates: DataFrame) -> DataFrame:
    """Keep, per subject ID, the candidate delivered last.

    Order: ``received_at``, then file name, then ``line_no``, all greatest-wins. A grouped
    ``max`` over a struct that leads with those keys is pre-aggregated on each partition,
    so a subject with very many corrections never gathers in one task.
    """
    cols = ["subject_id", "race", "sex", "age", "bmi", "sspg_level", "insulin_status"]
    latest = candidates.groupBy("subject_id").agg(
        F.max(F.struct("received_at", "file", "line_no", *cols[1:])).alias("w")
    )
    return latest.select("subject_id", *[F.col("w")[c].alias(c) for c in cols[1:]])


def _sql_number_ok(x: str) -> str:
    return f"({x} = 'NA' OR {q.is_number(x)})"


def _sql_number(x: str) -> str:
    return f"(CASE WHEN {x} = 'NA' THEN NULL ELSE {q.number_value(x)} END)"


# Reference SQL (DuckDB) expressions over a ``fields`` list: the number check of the three
# numeric fields, and the seven typed subject columns.
SQL_NUMBERS_OK = (
    f"{_sql_number_ok('fields[4]')} AND {_sql_number_ok('fields[5]')} AND {_sql_number_ok('fields[6]')}"
)
SQL_SUBJECT_COLUMNS = (
    "fields[1] AS subject_id, nullif(fields[2], 'unknown') AS race, fields[3] AS sex, "
    f"{_sql_number('fields[4]')} AS age, {_sql_number('fields[5]')} AS bmi, "
    f"{_sql_number('fields[6]')} AS sspg_level, nullif(fields[7], 'Unknown') AS insulin_status"
)

# Reference SQL (DuckDB): common table expressions that clean ``subject_lines`` into
# ``subject_classified`` (data lines with reason) and ``subject``.
SUBJECT_TABLE_SQL = f"""
{q.unique_lines("subject_lines", "subject_unique")},
subject_data AS (
  SELECT file, line_no, line, received_at, string_split({q.strip("line")}, ',') AS fields
  FROM subject_unique WHERE line_no > 0 AND {q.strip("line")} <> ''),
subject_keys AS (
  SELECT fields[1] AS key, count(*) AS n_key FROM subject_data WHERE len(fields) = 7 GROUP BY 1),
subject_classified AS (
  SELECT d.file, d.line_no, d.line, d.received_at, d.fields,
    CASE WHEN len(d.fields) <> 7 THEN 'field_count'
         WHEN k.n_key >= 2 THEN 'duplicate_key'
         WHEN NOT ({_sql_number_ok("d.fields[4]")} AND {_sql_number_ok("d.fields[5]")}
                   AND {_sql_number_ok("d.fields[6]")}) THEN 'bad_number' END AS reason
  FROM subject_data d LEFT JOIN subject_keys k ON len(d.fields) = 7 AND k.key = d.fields[1]),
subject AS (
  SELECT fields[1] AS subject_id, nullif(fields[2], 'unknown') AS race, fields[3] AS sex,
    {_sql_number("fields[4]")} AS age, {_sql_number("fields[5]")} AS bmi,
    {_sql_number("fields[6]")} AS sspg_level, nullif(fields[7], 'Unknown') AS insulin_status
  FROM subject_classified WHERE reason IS NULL)"""
