"""Release notes: the rows that came and went between two dates, table by table.

A release is what a whole load makes of everything received before a date. Tables are compared as
multisets of whole rows, by adding up +1 for each row of the new release and -1 for each of the old.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort import schemas
from omnicohort.cohort import COHORT_TABLES_SQL, ReceivedCohort
from omnicohort.session import fresh_dir
from omnicohort.sources.lines import ALL_SOURCES, MATRICES, Source

DEFAULT_OLD_UNTIL = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


class ChangedFiles(ReceivedCohort):
    """A release with only those matrix files of which something was received in a period.

    Facts come from the lines of one file, so all other files give both releases the same facts,
    which needn't be made and compared.
    """

    def __init__(self, release: ReceivedCohort, since: dt.datetime, until: dt.datetime | None):
        super().__init__(release.spark, release.source_dir, release.since, release.before, release.layers)
        self.period = ReceivedCohort(release.spark, release.source_dir, since, until)

    def raw_lines(self, source: Source) -> DataFrame:
        lines = super().raw_lines(source)
        if source not in MATRICES:
            return lines
        return lines.join(self.period.raw_lines(source).select("file").distinct(), "file", "left_semi")


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, each as often as it does, with
    ``change`` (``added`` or ``removed``)."""
    both = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    net = both.groupBy(*new.columns).agg(F.sum("_sign").alias("_net")).filter("_net <> 0")
    change = F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change")
    return net.select(*new.columns, change, F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_net"))).alias("_copy")).drop("_copy")


def release_changes_to(
    spark: SparkSession, source_dir: str, notes_dir: str, old_until: dt.datetime = DEFAULT_OLD_UNTIL, new_until: dt.datetime | None = None
) -> DataFrame:
    """Compare the releases of two dates and write the changed rows of each table under
    ``notes_dir/<table>``, in folders ``change=added`` and ``change=removed``.

    Returns ``table_name, n_old, n_new, n_added, n_removed`` for the six tables.
    """
    old, new = (ReceivedCohort(spark, source_dir, before=until) for until in (old_until, new_until))
    # Either release may be the earlier one.
    earlier, later = (old_until, new_until) if new_until is None or old_until <= new_until else (new_until, old_until)
    changed = {"abundance": [ChangedFiles(r, earlier, later) for r in (old, new)]}
    report = []
    for name in schemas.DATASET_TABLES:
        before, after = (getattr(r, name) for r in changed.get(name, (old, new)))
        rows = changed_rows(before, after)
        rows.write.mode("errorifexists").partitionBy("change").parquet(f"{notes_dir}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{notes_dir}/{name}")
        counts = {r.change: r["count"] for r in written.groupBy("change").count().collect()}
        n_old, added, removed = getattr(old, name).count(), counts.get("added", 0), counts.get("removed", 0)
        report.append((name, n_old, n_old + added - removed, added, removed))
    return spark.createDataFrame(report, "table_name string, n_old bigint, n_new bigint, n_added bigint, n_removed bigint")


def release_changes(
    spark: SparkSession, source_dir: str, old_until: dt.datetime = DEFAULT_OLD_UNTIL, new_until: dt.datetime | None = None
) -> DataFrame:
    """What changed between two dates, with the rows written into a fresh folder."""
    return release_changes_to(spark, source_dir, fresh_dir(spark, "release-notes"), old_until, new_until)


def _release_sql(table: str, condition: str) -> str:
    lines = ", ".join(f"{s.table} AS (SELECT * FROM main.{s.table} WHERE {condition})" for s in ALL_SOURCES)
    return f"(WITH {lines}, {COHORT_TABLES_SQL.removeprefix('WITH ')} SELECT * FROM {table})"


def _changes_sql(table: str) -> str:
    old, new = _release_sql(table, "received_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'"), _release_sql(table, "true")
    return f"""(WITH old AS MATERIALIZED {old}, new AS MATERIALIZED {new}
SELECT '{table}' AS table_name, (SELECT count(*) FROM old) AS n_old, (SELECT count(*) FROM new) AS n_new,
  (SELECT count(*) FROM (FROM new EXCEPT ALL FROM old)) AS n_added, (SELECT count(*) FROM (FROM old EXCEPT ALL FROM new)) AS n_removed)"""


# Reference SQL (DuckDB) for the default dates.
RELEASE_CHANGES_SQL = "\nUNION ALL\n".join(_changes_sql(t) for t in schemas.DATASET_TABLES)
