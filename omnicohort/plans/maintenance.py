"""Jobs that rewrite stored tables: erasing subjects, keeping each entity's facts together, and
giving each sample one ID.

All write new folders, publish them as the next version of the dataset in one step, and then
remove the files they replaced. Readers see the old tables or the new ones. A stopped run leaves
the old version current, and can be repeated.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort import schemas
from omnicohort.cohort import COHORT_TABLES_SQL
from omnicohort.functions import LINE_WHITESPACE, ascii_upper
from omnicohort.operators.matrices import subject_of
from omnicohort.plans.dataset import load_dataset_to
from omnicohort.session import fresh_dir, shared_dir
from omnicohort.sources.dataset import Dataset
from omnicohort.sources.lines import ANNOTATION

# -- erasing subjects ------------------------------------------------------------------
# The column that names the subject in each table with a row per subject, visit or sample.
SUBJECT_TABLES = ("subject", "sample", "visits", "visit_dates")
REJECT_TABLES = ("rejects", "visit_log_rejects")


def _upper(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_lowercase, string.ascii_uppercase))


def belongs_to(table: str, subject_ids: Sequence[str]) -> Column:
    """Whether a row of ``table`` belongs to one of the subjects, whatever the case of its ID.

    A refused line has no parsed ID, so it belongs to a subject if it begins with the ID.
    """
    ids = sorted({_upper(i) for i in subject_ids})
    if table in REJECT_TABLES:
        start = ascii_upper(F.ltrim(F.col("line"), F.lit(LINE_WHITESPACE)))
        begins = F.exists(F.array(*map(F.lit, ids)), lambda i: F.startswith(start, i))
        return F.coalesce((F.col("source") != ANNOTATION.name) & begins, F.lit(False))
    subject = F.col("subject_id") if table in SUBJECT_TABLES else subject_of()
    return F.coalesce(ascii_upper(subject).isin(ids), F.lit(False))


def busiest_subject(ds: Dataset) -> list[str]:
    """The subject with the most samples, as a list of one; the least ID of several."""
    per_subject = ds.sample.filter("subject_id <> ''").groupBy("subject_id").count()
    return [r.subject_id for r in per_subject.orderBy(F.desc("count"), "subject_id").limit(1).collect()]


def erase_subjects_in(ds: Dataset, subject_ids: Sequence[str]) -> DataFrame:
    """Delete every row of the given subjects from a dataset, and the files that held them.

    Only table folders with a matching row are rewritten. Returns ``table_name, n_deleted,
    n_rows`` for the six tables; visit dates and refused visit log lines are erased as well.

    Files that an earlier process wrote can't be removed here: ``Dataset.remove_replaced``
    names them in a warning, and the erasure is complete once they are deleted. The delivered
    files are not touched, so erase the subjects there before the next whole load.
    """
    if not all(subject_ids):
        raise ValueError("an empty subject ID would match every refused line")
    start = ds.current() or {"seq": 0, "tables": {}}
    tables, deleted = dict(start["tables"]), {}
    run_id = None
    for name in [n for n in (*schemas.DATASET_TABLES, *schemas.VISIT_LOG_TABLES) if n in tables and n != "annotation"]:
        theirs = belongs_to(name, subject_ids)
        held = ds.rows_by_folder(name, theirs) if subject_ids else {}
        if not held:
            continue
        run_id = run_id or ds.start_run("erase")
        rest = ds.write_table(run_id, name, ds.read_paths(name, list(held)).filter(~theirs))
        deleted[name] = sum(held.values())
        tables[name] = {
            "paths": [p for p in tables[name]["paths"] if p not in held] + rest["paths"],
            "n_rows": tables[name]["n_rows"] - deleted[name],
        }
    if run_id:
        ds.publish(tables, run_id, replaces=start)
    # Also when nothing matched: a run stopped after publishing may have left its old files.
    ds.remove_replaced()
    rows = [(name, deleted.get(name, 0), ds.table(name).count()) for name in schemas.DATASET_TABLES]
    return ds.spark.createDataFrame(rows, "table_name string, n_deleted bigint, n_rows bigint")


def erase_subjects(spark: SparkSession, source_dir: str, subject_ids: Sequence[str] | None = None) -> DataFrame:
    """Load a dataset and erase subjects from it, by default the one with the most samples."""
    ds = Dataset(spark, fresh_dir(spark, "datasets"))
    load_dataset_to(spark, source_dir, ds.root)
    return erase_subjects_in(ds, busiest_subject(ds) if subject_ids is None else subject_ids)


def _erased_sql(table: str, theirs: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {theirs}) AS n_deleted, "
        f"count(*) FILTER (WHERE NOT {theirs}) AS n_rows FROM {table}, erased"
    )


# Reference SQL (DuckDB) for the default subject.
ERASE_SUBJECTS_SQL = (
    COHORT_TABLES_SQL
    + """, erased AS (SELECT upper(subject_id) AS id FROM sample WHERE subject_id <> ''
  GROUP BY subject_id ORDER BY count(*) DESC, subject_id LIMIT 1)
"""
    + "\nUNION ALL\n".join(
        [
            *(_erased_sql(t, "(upper(subject_id) = id)") for t in ("subject", "sample", "visits")),
            _erased_sql("abundance", "(upper(split_part(sample_id, '-', 1)) = id)"),
            _erased_sql("annotation", "(id IS NULL)"),
            _erased_sql("rejects", "(source <> 'annotation' AND starts_with(upper(ltrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), id))"),
        ]
    )
)


# -- one ID for each sample ------------------------------------------------------------
def unified_subject(subject_id: Column) -> Column:
    return ascii_upper(subject_id)


def unified_visit(visit_id: Column) -> Column:
    """The visit without leading zeros; ``000`` is ``0``, and an empty one stays empty."""
    return F.regexp_replace(visit_id, r"(?s)\A0+(?=.)", "")


def _unified_sample(sample_id: Column) -> Column:
    parts = [F.substring_index(sample_id, "-", end) for end in (1, -1)]
    return F.concat_ws("-", unified_subject(parts[0]), unified_visit(parts[1]))


def unify_sample_ids_in(ds: Dataset) -> DataFrame:
    """Merge samples whose IDs differ only by letter case or by zeros before the visit.

    Layers join on exact sample IDs, so a sample spelled in two ways falls apart. The sample,
    visits and abundance tables take the unified IDs; no fact is lost or merged. Only folders of
    facts that hold another spelling are rewritten, and a repeated run rewrites nothing. Visit
    dates keep the spelling of the clinics' logs.

    Returns, per sample, its IDs, the ``former_ids`` it had before this run and its ``n_facts``.
    """
    start = ds.current() or {"seq": 0, "tables": {}}
    tables = dict(start["tables"])
    unified = ds.sample.select(
        _unified_sample(F.col("sample_id")).alias("sample_id"),
        unified_subject(F.col("subject_id")).alias("subject_id"),
        unified_visit(F.col("visit_id")).alias("visit_id"),
        F.col("sample_id").alias("former_id"),
    )
    merged = unified.groupBy("sample_id", "subject_id", "visit_id").agg(F.array_sort(F.collect_set("former_id")).alias("former_ids"))
    # Written first, since the spellings are gone from the dataset once it is.
    former = ds.files.new_folder(f"{shared_dir(ds.spark)}/omnicohort/former-ids")
    merged.write.parquet(former)
    merged = ds.spark.read.schema(merged.schema).parquet(former)
    other = F.col("sample_id") != _unified_sample(F.col("sample_id"))
    if not ds.sample.filter(other).isEmpty():
        run_id = ds.start_run("unify")
        tables["sample"] = ds.write_table(run_id, "sample", merged)
        tables["visits"] = ds.write_table(run_id, "visits", merged)
        held = ds.rows_by_folder("abundance", other)
        if held:
            facts = ds.read_paths("abundance", list(held)).withColumn("sample_id", _unified_sample(F.col("sample_id")))
            rewritten = ds.write_table(run_id, "abundance", facts)
            tables["abundance"] = {
                "paths": [p for p in tables["abundance"]["paths"] if p not in held] + rewritten["paths"],
                "n_rows": tables["abundance"]["n_rows"],
            }
        ds.publish(tables, run_id, replaces=start)
    ds.remove_replaced()
    facts = ds.abundance.groupBy("sample_id").agg(F.count("*").alias("n_facts"))
    return merged.join(facts, "sample_id", "left").select(
        "sample_id", "subject_id", "visit_id", "former_ids", F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_facts")
    )


def unify_sample_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a dataset and give each of its samples one ID."""
    ds = Dataset(spark, fresh_dir(spark, "datasets"))
    load_dataset_to(spark, source_dir, ds.root)
    return unify_sample_ids_in(ds)


# Reference SQL (DuckDB).
UNIFY_SAMPLE_IDS_SQL = (
    COHORT_TABLES_SQL
    + """, unified AS (
  SELECT sample_id AS former_id, upper(subject_id) AS subject_id,
    CASE WHEN visit_id <> '' AND ltrim(visit_id, '0') = '' THEN '0' ELSE ltrim(visit_id, '0') END AS visit_id FROM sample),
facts AS (SELECT sample_id AS former_id, count(*) AS n FROM abundance GROUP BY 1)
SELECT subject_id || '-' || visit_id AS sample_id, subject_id, visit_id, list_sort(list(former_id)) AS former_ids,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS n_facts
FROM unified LEFT JOIN facts USING (former_id) GROUP BY subject_id, visit_id"""
)


# -- keeping an entity's facts together ------------------------------------------------
# Stored bytes of a file, and facts of a row group. One task sorts the facts of a file in memory:
# two or three million. Readers skip row groups by their least and greatest entity, so small ones
# keep a question about one entity small.
FILE_BYTES = 8 << 20
GROUP_FACTS = 100_000


def _with_file(facts: DataFrame) -> DataFrame:
    return facts.withColumn("file", F.input_file_name())


def compact_facts_in(ds: Dataset) -> DataFrame:
    """Merge the fact table's folders into few files, sorted by layer and entity.

    Facts are range-partitioned by layer, entity and sample, so that an entity with very many
    facts spans neighbouring files instead of one task. Returns, per layer, ``n_rows``,
    ``n_entities`` and the files that held its facts before and do now.
    """
    start = ds.current() or {"seq": 0, "tables": {}}
    spark, old = ds.spark, start["tables"].get("abundance", {"paths": []})["paths"]
    schema = "layer string, n_files_before bigint"
    # Collected, as the files are gone once the result is read: a row per layer.
    counts = _with_file(ds.abundance).groupBy("layer").agg(F.count_distinct("file")).collect() if old else []
    before = spark.createDataFrame(counts, schema)
    if old:
        order = ("layer", "entity_id", "sample_id")
        n_files = -(-sum(ds.files.size(p) for p in old) // FILE_BYTES)
        facts = ds.abundance.repartitionByRange(max(n_files, 1), *order).sortWithinPartitions(*order)
        run_id = ds.start_run("compact")
        entry = ds.write_table(run_id, "abundance", facts, **{"parquet.block.row.count.limit": GROUP_FACTS})
        ds.publish(start["tables"] | {"abundance": entry}, run_id, replaces=start)
        ds.remove_replaced()
    now = _with_file(ds.abundance).groupBy("layer").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("entity_id").alias("n_entities"),
        F.count_distinct("file").alias("n_files"),
    )
    return now.join(before, "layer").select("layer", "n_rows", "n_entities", "n_files_before", "n_files")
