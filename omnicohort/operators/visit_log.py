"""Cleaning the clinics' visit logs into one dated visit per subject and visit ID.

Rules, applied to each data line once:

* the stripped line must split into exactly three comma fields (``field_count``);
* the date is ``NA`` (NULL) or a real calendar day written ``YYYY-MM-DD`` (``bad_date``
  otherwise): nothing is trimmed, guessed or reordered;
* the line received last decides a visit's date, so a later ``NA`` withdraws one. Equal
  arrival times go to the greater file name, then the greater line number.

IDs are exact text, so ``1004`` and ``01004`` are different visits, as they are in sample IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicohort.functions import day_value
from omnicohort.functions import sql_text as q
from omnicohort.operators import reasons
from omnicohort.sources.lines import VISIT_LOG, data_lines

N_FIELDS = 3
# The date of a visit that is planned, cancelled or no longer known.
DATE_MISSING = "NA"


def classify_visit_lines(unique: DataFrame) -> DataFrame:
    """Data lines with ``subject_id``, ``visit_id``, ``visit_date`` and ``reason``."""
    data = data_lines(unique, VISIT_LOG)
    day = F.get("fields", 2)
    reason = F.when(F.size("fields") != N_FIELDS, F.lit(reasons.FIELD_COUNT)).when(
        (day != DATE_MISSING) & day_value(day).isNull(), F.lit(reasons.BAD_DATE)
    )
    return data.select(
        "file",
        "line_no",
        "line",
        "received_at",
        F.get("fields", 0).alias("subject_id"),
        F.get("fields", 1).alias("visit_id"),
        day_value(day).alias("visit_date"),
        reason.alias("reason"),
    )


def visit_date_table(classified: DataFrame) -> DataFrame:
    """``subject_id, visit_id, visit_date`` of accepted lines, the latest line of a visit winning.

    The latest line is a grouped maximum, which is combined on each partition before the
    shuffle and doesn't depend on the order of the lines.
    """
    latest = (
        classified.filter(F.col("reason").isNull())
        .groupBy("subject_id", "visit_id")
        .agg(F.max(F.struct("received_at", "file", "line_no", "visit_date")).alias("latest"))
    )
    return latest.select("subject_id", "visit_id", F.col("latest.visit_date").alias("visit_date"))


def visit_log_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        F.lit(VISIT_LOG.name).alias("source"), "file", "line_no", "reason", "line"
    )


_DAY = "CASE WHEN regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[3] >= '0001' THEN TRY_CAST(fields[3] AS DATE) END"

# Reference SQL (DuckDB): common table expressions that clean ``visit_log_lines`` into
# ``visit_log`` (data lines with reason) and ``visit_dates``.
VISIT_DATES_SQL = f"""
{q.unique_lines("visit_log_lines", "visit_log_unique")},
visit_log_data AS (
  SELECT file, line_no, line, received_at, string_split({q.strip("line")}, ',') AS fields
  FROM visit_log_unique WHERE line_no > 0 AND {q.strip("line")} <> ''),
visit_log AS (
  SELECT *, CASE WHEN len(fields) <> 3 THEN 'field_count'
                 WHEN fields[3] <> 'NA' AND {_DAY} IS NULL THEN 'bad_date' END AS reason, {_DAY} AS visit_date
  FROM visit_log_data),
visit_dates AS (
  SELECT subject_id, visit_id, visit_date FROM (
    SELECT fields[1] AS subject_id, fields[2] AS visit_id, visit_date, row_number() OVER (
      PARTITION BY fields[1], fields[2] ORDER BY received_at DESC, file DESC, line_no DESC) AS place
    FROM visit_log WHERE reason IS NULL) WHERE place = 1)"""
