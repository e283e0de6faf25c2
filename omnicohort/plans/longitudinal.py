"""Change over time: dated visits, the change from visit to visit, and yearly drift per entity.

Visits get their dates from the clinics' visit logs. A sample is dated when its subject and
visit have a date there; other samples are left out. Values are the cell means ``v`` of
``omnicohort.plans.profiles``.

Facts far outnumber visits, so the facts are moved once, by (layer, subject, entity): the cell
means, the order of a subject's visits and the sums within subjects all keep that partitioning.
A subject with a large share of all samples is spread by its entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.operators.matrices import subject_of, visit_of
from omnicohort.operators.visit_log import VISIT_DATES_SQL, visit_log_rejects
from omnicohort.plans.profiles import finite_facts
from omnicohort.session import fresh_dir
from omnicohort.sources.dataset import Dataset

DAYS_PER_YEAR = 365.25
# Sums of squares below these shares of what they are computed from are rounding noise.
NO_SPREAD = 1e-24
NO_RESIDUAL = 1e-12


# -- loading the visit log -------------------------------------------------------------
def load_visit_dates_to(spark: SparkSession, source_dir: str, dataset_dir: str) -> DataFrame:
    """Clean the visit logs of ``source_dir`` into the dataset at ``dataset_dir``.

    Publishes ``visit_dates`` and ``visit_log_rejects`` (refused lines with their reasons);
    the dataset's other tables stay as they are. Returns the visit dates, read back.
    """
    cohort = Cohort(spark, source_dir)
    ds = Dataset(spark, dataset_dir)
    run_id = ds.start_run("visit_log")
    written = {
        "visit_dates": ds.write_table(run_id, "visit_dates", cohort.visit_dates),
        "visit_log_rejects": ds.write_table(run_id, "visit_log_rejects", visit_log_rejects(cohort.visit_log_lines)),
    }
    ds.publish((ds.current() or {"tables": {}})["tables"] | written, run_id)
    return ds.visit_dates


def load_visit_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dated visit per subject and visit ID, loaded into a fresh dataset folder."""
    return load_visit_dates_to(spark, source_dir, fresh_dir(spark, "datasets"))


_TABLES_SQL = COHORT_TABLES_SQL + "," + VISIT_DATES_SQL
LOAD_VISIT_DATES_SQL = "WITH " + VISIT_DATES_SQL + " SELECT subject_id, visit_id, visit_date FROM visit_dates"


# -- dated cell means ------------------------------------------------------------------
def dated_values(tables) -> DataFrame:
    """``v`` of dated samples: ``layer, subject_id, entity_id, visit_id, visit_date, value``."""
    facts = finite_facts(tables.abundance).select(
        "layer", "entity_id", subject_of().alias("subject_id"), visit_of().alias("visit_id"), "abundance"
    )
    dated = facts.join(tables.visit_dates.filter("visit_date is not null"), ["subject_id", "visit_id"])
    series = ["layer", "subject_id", "entity_id"]
    # A cell has a fact or two, so combining them before the shuffle would save nothing, while
    # this one exchange also serves the windows and sums over a subject's visits.
    return dated.repartition(*series).groupBy(*series, "visit_id", "visit_date").agg(F.avg("abundance").alias("value"))


_DATED_SQL = """, dated AS (
  SELECT a.layer, d.subject_id, a.entity_id, d.visit_id, d.visit_date, avg(a.abundance) AS value
  FROM abundance a JOIN sample s ON a.sample_id = s.sample_id
  JOIN visit_dates d ON s.subject_id = d.subject_id AND s.visit_id = d.visit_id
  WHERE a.abundance IS NOT NULL AND isfinite(a.abundance) AND d.visit_date IS NOT NULL
  GROUP BY ALL)
"""


# -- change between visits -------------------------------------------------------------
def subject_longitudinal_change_in(tables) -> DataFrame:
    visits = Window.partitionBy("layer", "subject_id", "entity_id").orderBy("visit_date", "visit_id")
    before = {c: F.lag(c).over(visits) for c in ("visit_id", "visit_date", "value")}
    paired = dated_values(tables).select(
        "*",
        before["visit_id"].alias("from_visit_id"),
        before["visit_date"].alias("from_date"),
        before["value"].alias("from_value"),
    )
    return paired.filter("from_date is not null").select(
        "layer",
        "subject_id",
        "entity_id",
        "from_visit_id",
        "visit_id",
        "from_date",
        "visit_date",
        F.date_diff("visit_date", "from_date").alias("days"),
        "from_value",
        "value",
        (F.col("value") - F.col("from_value")).alias("change"),
    )


def subject_longitudinal_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and entity, the change from each dated visit with a value to the next one."""
    return subject_longitudinal_change_in(Cohort(spark, source_dir))


SUBJECT_LONGITUDINAL_CHANGE_SQL = (
    _TABLES_SQL
    + _DATED_SQL
    + """SELECT layer, subject_id, entity_id, from_visit_id, visit_id, from_date, visit_date,
  date_diff('day', from_date, visit_date) AS days, from_value, value, value - from_value AS change
FROM (SELECT *, lag(visit_id) OVER w AS from_visit_id, lag(visit_date) OVER w AS from_date, lag(value) OVER w AS from_value
      FROM dated WINDOW w AS (PARTITION BY layer, subject_id, entity_id ORDER BY visit_date, visit_id))
WHERE from_date IS NOT NULL"""
)


# -- yearly drift within subjects ------------------------------------------------------
def entity_time_trend_in(tables) -> DataFrame:
    """Slope of a regression within subjects: each one's times and values are centred on their
    own means, so what differs between subjects cancels out.

    Spark's covariance and variance carry centred sums, merged across partitions, so neither
    large values nor late dates cost precision.
    """
    years = F.date_diff("visit_date", F.lit("1970-01-01").cast("date")) / F.lit(DAYS_PER_YEAR)
    values = dated_values(tables).withColumn("t", years)
    n = F.count("*")
    subjects = (
        values.groupBy("layer", "subject_id", "entity_id")
        .agg(
            n.alias("n"),
            (F.min("visit_date") < F.max("visit_date")).alias("moves"),
            (n * F.var_pop("t")).alias("tt"),
            (n * F.covar_pop("t", "value")).alias("tv"),
            (n * F.var_pop("value")).alias("vv"),
            F.sum(F.col("value") * F.col("value")).alias("size"),
        )
        .filter("moves")
    )
    sums = subjects.groupBy("layer", "entity_id").agg(
        F.count("*").alias("n_subjects"),
        F.sum("n").alias("n_samples"),
        *(F.sum(c).alias(c) for c in ("tt", "tv", "vv", "size")),
    )
    slope = F.col("tv") / F.col("tt")
    residual = F.col("vv") - slope * F.col("tv")
    freedom = F.col("n_samples") - F.col("n_subjects") - 1
    varies = (F.col("vv") > F.lit(NO_SPREAD) * F.col("size")) & (residual > F.lit(NO_RESIDUAL) * F.col("vv"))
    t_stat = F.when((freedom >= 1) & varies, slope / F.sqrt(residual / (freedom * F.col("tt"))))
    return sums.select("layer", "entity_id", "n_subjects", "n_samples", slope.alias("slope"), t_stat.alias("t_stat"))


def entity_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity, how its abundance drifts a year within subjects, with a t statistic."""
    return entity_time_trend_in(Cohort(spark, source_dir))


ENTITY_TIME_TREND_SQL = (
    _TABLES_SQL
    + _DATED_SQL
    + """, timed AS (
  SELECT *, date_diff('day', DATE '1970-01-01', visit_date) / 365.25 AS t,
    min(visit_date) OVER s < max(visit_date) OVER s AS moves FROM dated
  WINDOW s AS (PARTITION BY layer, subject_id, entity_id)),
centred AS (
  SELECT *, t - avg(t) OVER s AS dt, value - avg(value) OVER s AS dv FROM timed WHERE moves
  WINDOW s AS (PARTITION BY layer, subject_id, entity_id)),
fitted AS (
  SELECT *, sum(dt * dv) OVER e / sum(dt * dt) OVER e AS slope FROM centred WINDOW e AS (PARTITION BY layer, entity_id)),
summed AS (
  SELECT layer, entity_id, count(DISTINCT subject_id) AS n_subjects, count(*) AS n_samples, any_value(slope) AS slope,
    sum(dt * dt) AS tt, sum(dv * dv) AS vv, sum(value * value) AS size, sum((dv - slope * dt) * (dv - slope * dt)) AS residual
  FROM fitted GROUP BY 1, 2)
SELECT layer, entity_id, n_subjects, n_samples, slope,
  CASE WHEN n_samples - n_subjects - 1 >= 1 AND vv > 1e-24 * size AND residual > 1e-12 * vv
       THEN slope / sqrt(residual / ((n_samples - n_subjects - 1) * tt)) END AS t_stat
FROM summed"""
)
