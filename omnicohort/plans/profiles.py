"""Abundance profiles: per-entity and per-sample statistics, scaling, ranking and group tests.

Many of these start from the cell mean ``v(layer, sample_id, entity_id)``: the mean of the
finite, non-NULL abundances a sample has for an entity (a sample delivered on several lines
has several facts per entity). Subject-level values ``u(layer, subject_id, entity_id)`` are the
mean of ``v`` over a subject's samples. A fact's subject is the text before the ``-`` of its
sample ID, so no join to the sample table is needed for it.

Plans are grouped aggregates with map-side combine, so a subject or sample holding a large
share of all facts is reduced on each partition before any shuffle. Windows are used only
where their partitions are bounded by the number of entities in a layer, never by the
number of samples or subjects, which grow with the cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.cohort import COHORT_TABLES_SQL, Cohort
from omnicohort.functions import finite_or_null, is_finite
from omnicohort.functions.statistics import correlation
from omnicohort.operators.matrices import subject_of, union_all


def _entity() -> Column:
    """The entity as one key of groups that are about as many as the facts.

    With plain texts as keys, Spark first tries each fact in a small map meant for few groups.
    """
    return F.struct("layer", "entity_id").alias("entity")


def finite_facts(abundance: DataFrame) -> DataFrame:
    return abundance.filter(is_finite("abundance"))


def cell_means(abundance: DataFrame) -> DataFrame:
    """``v``: one row per (layer, sample_id, entity_id) having a finite value."""
    means = finite_facts(abundance).groupBy("sample_id", _entity()).agg(F.avg("abundance").alias("value"))
    return means.select("entity.layer", "sample_id", "entity.entity_id", "value")


def subject_means(tables, layer: str | None = None) -> DataFrame:
    """``u``: the mean of ``v`` over each subject's samples, per entity of one layer or of all.

    A cohort is melted where the lines of a subject are. Both means group by the subject, so its
    facts stay there. Those of a large subject are spread over tasks, which share their sums.
    """
    if isinstance(tables, Cohort):
        parts = tables.subject_abundance(layer)
    else:
        facts = tables.abundance if layer is None else tables.layer_abundance(layer)
        parts = [facts.withColumn("subject_id", subject_of())]
    means = []
    for facts in parts:
        v = finite_facts(facts).groupBy("subject_id", _entity(), "sample_id").agg(F.avg("abundance").alias("value"))
        u = v.groupBy("subject_id", "entity").agg(F.avg("value").alias("u"))
        means.append(u.select("entity.layer", "subject_id", "entity.entity_id", "u"))
    return union_all(means)


_V_SQL = """, v AS (
  SELECT layer, sample_id, entity_id, avg(abundance) AS value FROM abundance
  WHERE abundance IS NOT NULL AND isfinite(abundance) GROUP BY 1, 2, 3),
u AS (
  SELECT layer, split_part(sample_id, '-', 1) AS subject_id, entity_id, avg(value) AS u
  FROM v GROUP BY 1, 2, 3)
"""


# -- entity summary --------------------------------------------------------------------
def entity_summary_in(tables) -> DataFrame:
    fin = finite_or_null("abundance")
    # Counted over cells, whose facts lie together; a distinct count here would move every fact.
    samples = cell_means(tables.abundance).groupBy("layer", "entity_id").agg(F.count("*").alias("n"))
    summary = tables.abundance.groupBy("layer", "entity_id").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("abundance").isNull(), 1)).alias("n_null"),
        F.min(fin).alias("min_abundance"),
        F.max(fin).alias("max_abundance"),
        F.avg(fin).alias("mean_abundance"),
        F.stddev_samp(fin).alias("sd_abundance"),
    )
    return summary.join(samples, ["layer", "entity_id"], "left").select(
        "layer", "entity_id", "n_rows", "n_null", F.coalesce("n", F.lit(0)).alias("n_samples"),
        "min_abundance", "max_abundance", "mean_abundance", "sd_abundance",
    )


def entity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer and entity: fact counts, NULLs, samples and value distribution."""
    return entity_summary_in(Cohort(spark, source_dir))


_FIN = "CASE WHEN isfinite(abundance) THEN abundance END"
ENTITY_SUMMARY_SQL = (
    COHORT_TABLES_SQL
    + f"""SELECT layer, entity_id, count(*) AS n_rows, count(*) FILTER (WHERE abundance IS NULL) AS n_null,
  count(DISTINCT CASE WHEN isfinite(abundance) THEN sample_id END) AS n_samples,
  min({_FIN}) AS min_abundance, max({_FIN}) AS max_abundance, avg({_FIN}) AS mean_abundance,
  stddev_samp({_FIN}) AS sd_abundance
FROM abundance GROUP BY 1, 2"""
)


# -- sample summary --------------------------------------------------------------------
def sample_summary_in(tables) -> DataFrame:
    fin = finite_or_null("abundance")
    return tables.abundance.groupBy("layer", "sample_id").agg(
        F.count("*").alias("n_rows"),
        F.count(fin).alias("n_values"),
        F.count_distinct(F.when(is_finite("abundance"), F.col("entity_id"))).alias("n_entities"),
        F.sum(fin).alias("total_abundance"),
        F.avg(fin).alias("mean_abundance"),
    )


def sample_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer and sample: usable values, distinct entities, total and mean intensity."""
    return sample_summary_in(Cohort(spark, source_dir))


SAMPLE_SUMMARY_SQL = (
    COHORT_TABLES_SQL
    + f"""SELECT layer, sample_id, count(*) AS n_rows, count({_FIN}) AS n_values,
  count(DISTINCT CASE WHEN isfinite(abundance) THEN entity_id END) AS n_entities,
  sum({_FIN}) AS total_abundance, avg({_FIN}) AS mean_abundance
FROM abundance GROUP BY 1, 2"""
)


# -- relative abundance ----------------------------------------------------------------
def normalized_abundance_in(tables, layer: str = "transcriptome") -> DataFrame:
    v = cell_means(tables.layer_abundance(layer))
    # A sample has at most one row per entity of the layer here, so this window's
    # partitions are bounded by the header width whatever the cohort size.
    total = F.sum("value").over(Window.partitionBy("sample_id"))
    return v.select(
        "sample_id",
        "entity_id",
        "value",
        F.when(total != 0, F.col("value") / total).alias("relative"),
    )


def normalized_abundance(
    spark: SparkSession, source_dir: str, layer: str = "transcriptome"
) -> DataFrame:
    """Each sample's cell means scaled to relative abundances summing to one."""
    return normalized_abundance_in(Cohort(spark, source_dir), layer)


NORMALIZED_ABUNDANCE_SQL = (
    COHORT_TABLES_SQL
    + _V_SQL
    + """SELECT sample_id, entity_id, value,
  CASE WHEN sum(value) OVER (PARTITION BY sample_id) <> 0
       THEN value / sum(value) OVER (PARTITION BY sample_id) END AS relative
FROM v WHERE layer = 'transcriptome'"""
)


# -- z-scores --------------------------------------------------------------------------
def abundance_zscores_in(tables) -> DataFrame:
    v = cell_means(tables.abundance)
    # Entity statistics are an aggregate joined back, not a window: an entity's partition
    # would hold every sample of the cohort.
    stats = v.groupBy("layer", "entity_id").agg(
        F.avg("value").alias("m"), F.stddev_samp("value").alias("s")
    )
    z = F.when(F.col("s").isNotNull() & (F.col("s") != 0), (F.col("value") - F.col("m")) / F.col("s"))
    # One row per entity: broadcast on that bound, so that the cells stay where they are.
    return v.join(F.broadcast(stats), ["layer", "entity_id"]).select(
        "layer", "sample_id", "entity_id", "value", z.alias("z")
    )


def abundance_zscores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cell means standardised per entity across the samples of a layer."""
    return abundance_zscores_in(Cohort(spark, source_dir))


ABUNDANCE_ZSCORES_SQL = (
    COHORT_TABLES_SQL
    + _V_SQL
    + """, st AS (SELECT layer, entity_id, avg(value) AS m, stddev_samp(value) AS s FROM v GROUP BY 1, 2)
SELECT v.layer, v.sample_id, v.entity_id, v.value,
  CASE WHEN st.s IS NOT NULL AND st.s <> 0 THEN (v.value - st.m) / st.s END AS z
FROM v JOIN st ON v.layer = st.layer AND v.entity_id = st.entity_id"""
)


# -- top entities per sample -----------------------------------------------------------
def top_entities_per_sample_in(tables, k: int = 10) -> DataFrame:
    v = cell_means(tables.abundance)
    # rank() is 1 + the number of strictly greater values, so ties share a rank. The
    # partition is one sample's entities, bounded by the layer's header width. Sorting compares
    # sample IDs first, as they tell more rows apart than layers do.
    w = Window.partitionBy("sample_id", "layer").orderBy(F.col("value").desc())
    ranked = v.select("layer", "sample_id", "entity_id", "value", F.rank().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= int(k)).select(
        "layer", "sample_id", "entity_id", "value", F.col("rank").cast("int").alias("rank")
    )


def top_entities_per_sample(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most abundant entities of each sample and layer, ties kept."""
    return top_entities_per_sample_in(Cohort(spark, source_dir), k)


TOP_ENTITIES_PER_SAMPLE_SQL = (
    COHORT_TABLES_SQL
    + _V_SQL
    + """SELECT layer, sample_id, entity_id, value, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY layer, sample_id ORDER BY value DESC) AS rnk FROM v)
WHERE rnk <= 10"""
)


# -- insulin-resistant against insulin-sensitive ---------------------------------------
def _when_status(status: str, c: Column) -> Column:
    return F.when(F.col("insulin_status") == status, c)


def differential_abundance_in(tables, group_a: str = "IR", group_b: str = "IS") -> DataFrame:
    u = subject_means(tables)
    groups = tables.subject.filter(F.col("insulin_status").isin(group_a, group_b)).select(
        "subject_id", "insulin_status"
    )
    labelled = u.join(groups, "subject_id")
    agg = labelled.groupBy("layer", "entity_id").agg(
        F.count(_when_status(group_a, F.col("u"))).alias("n_ir"),
        F.count(_when_status(group_b, F.col("u"))).alias("n_is"),
        F.avg(_when_status(group_a, F.col("u"))).alias("mean_ir"),
        F.avg(_when_status(group_b, F.col("u"))).alias("mean_is"),
        F.var_samp(_when_status(group_a, F.col("u"))).alias("var_ir"),
        F.var_samp(_when_status(group_b, F.col("u"))).alias("var_is"),
    )
    diff = F.col("mean_ir") - F.col("mean_is")
    denom = F.sqrt(F.col("var_ir") / F.col("n_ir") + F.col("var_is") / F.col("n_is"))
    welch = F.when(
        (F.col("n_ir") >= 2) & (F.col("n_is") >= 2) & (denom != 0), diff / denom
    )
    return agg.select(
        "layer",
        "entity_id",
        "n_ir",
        "n_is",
        "mean_ir",
        "mean_is",
        diff.alias("diff"),
        welch.alias("welch_t"),
    )


def differential_abundance_ir_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity: IR and IS group means of subject-level values, difference and Welch t."""
    return differential_abundance_in(Cohort(spark, source_dir))


DIFFERENTIAL_ABUNDANCE_SQL = (
    COHORT_TABLES_SQL
    + _V_SQL
    + """, g AS (
  SELECT u.layer, u.entity_id,
    count(u.u) FILTER (WHERE s.insulin_status = 'IR') AS n_ir,
    count(u.u) FILTER (WHERE s.insulin_status = 'IS') AS n_is,
    avg(u.u) FILTER (WHERE s.insulin_status = 'IR') AS mean_ir,
    avg(u.u) FILTER (WHERE s.insulin_status = 'IS') AS mean_is,
    var_samp(u.u) FILTER (WHERE s.insulin_status = 'IR') AS var_ir,
    var_samp(u.u) FILTER (WHERE s.insulin_status = 'IS') AS var_is
  FROM u JOIN subject s ON u.subject_id = s.subject_id
  WHERE s.insulin_status IN ('IR', 'IS') GROUP BY 1, 2)
SELECT layer, entity_id, n_ir, n_is, mean_ir, mean_is, mean_ir - mean_is AS diff,
  CASE WHEN n_ir >= 2 AND n_is >= 2 AND sqrt(var_ir / n_ir + var_is / n_is) <> 0
       THEN (mean_ir - mean_is) / sqrt(var_ir / n_ir + var_is / n_is) END AS welch_t
FROM g"""
)


# -- correlation with SSPG -------------------------------------------------------------
def entity_sspg_correlation_in(tables) -> DataFrame:
    u = subject_means(tables)
    sspg = tables.subject.filter(is_finite("sspg_level")).select("subject_id", "sspg_level")
    pairs = u.join(sspg, "subject_id")
    agg = pairs.groupBy("layer", "entity_id").agg(
        F.count("*").alias("n"),
        correlation("u", "sspg_level").alias("r_raw"),
        F.var_samp("u").alias("var_u"),
        F.var_samp("sspg_level").alias("var_s"),
    )
    r = F.when(
        (F.col("n") >= 3) & (F.col("var_u") != 0) & (F.col("var_s") != 0), F.col("r_raw")
    )
    return agg.select("layer", "entity_id", "n", r.alias("r"))


def entity_sspg_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each entity's subject-level values with SSPG level."""
    return entity_sspg_correlation_in(Cohort(spark, source_dir))


ENTITY_SSPG_CORRELATION_SQL = (
    COHORT_TABLES_SQL
    + _V_SQL
    + """SELECT u.layer, u.entity_id, count(*) AS n,
  CASE WHEN count(*) >= 3 AND var_samp(u.u) <> 0 AND var_samp(s.sspg_level) <> 0
       THEN corr(u.u, s.sspg_level) END AS r
FROM u JOIN subject s ON u.subject_id = s.subject_id
WHERE s.sspg_level IS NOT NULL AND isfinite(s.sspg_level) GROUP BY 1, 2"""
)


# -- subject-level statistics ----------------------------------------------------------
def subject_entity_stats_in(tables) -> DataFrame:
    facts = finite_facts(tables.abundance)
    return facts.groupBy("layer", subject_of().alias("subject_id"), "entity_id").agg(
        F.count("*").alias("n_values"),
        F.min("abundance").alias("min_abundance"),
        F.max("abundance").alias("max_abundance"),
        F.avg("abundance").alias("mean_abundance"),
    )


def subject_entity_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer, subject and entity: count, min, max and mean of finite values."""
    return subject_entity_stats_in(Cohort(spark, source_dir))


SUBJECT_ENTITY_STATS_SQL = (
    COHORT_TABLES_SQL
    + """SELECT layer, split_part(sample_id, '-', 1) AS subject_id, entity_id, count(*) AS n_values,
  min(abundance) AS min_abundance, max(abundance) AS max_abundance, avg(abundance) AS mean_abundance
FROM abundance WHERE abundance IS NOT NULL AND isfinite(abundance) GROUP BY 1, 2, 3"""
)


# -- approximate quantiles and distinct counts -----------------------------------------
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000, far inside 1% of n


def approx_entity_quantiles_in(tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile per entity from mergeable quantile sketches.

    Each partition builds a bounded-size sketch per entity and the sketches merge after the
    shuffle, so no entity's values are ever gathered or sorted in one place.
    """
    facts = finite_facts(tables.abundance)
    agg = facts.groupBy("layer", "entity_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("abundance", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "layer", "entity_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_entity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_entity_quantiles_in(Cohort(spark, source_dir))


SUBJECT_COUNT_RSD = 0.01  # HyperLogLog++ relative standard deviation; 5% is five deviations


def approx_subjects_per_entity_in(tables, rsd: float = SUBJECT_COUNT_RSD) -> DataFrame:
    """Estimated distinct subjects with a finite value per entity (HyperLogLog++ sketches)."""
    facts = finite_facts(tables.abundance)
    return facts.groupBy("layer", "entity_id").agg(
        F.approx_count_distinct(subject_of(), rsd).cast("double").alias("approx_subjects")
    )


def approx_subjects_per_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_subjects_per_entity_in(Cohort(spark, source_dir))
