"""Dataset jobs: create, load, reload, resume, append, upsert and text export.

A load reads the five landing tables of ``source_dir`` and writes the six cleaned tables
into a ``Dataset`` folder. The classified lines of each source are persisted for the length
of the load, so each landing table is scanned and shuffled once even though several tables
are derived from it; a lost executor's blocks are recomputed from the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from omnicohort import schemas
from omnicohort.cohort import COHORT_TABLES_SQL, Cohort, ReceivedCohort
from omnicohort.operators import matrices, subjects
from omnicohort.plans import questions
from omnicohort.session import Files, fresh_dir
from omnicohort.sources import lines as src
from omnicohort.sources.dataset import Dataset, DatasetNotEmpty

TABLES = tuple(schemas.DATASET_TABLES)

# Auxiliary table of a dataset: the matrix data lines already loaded, for idempotent appends.
LOADED_LINES = "loaded_matrix_lines"
LOADED_LINES_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("file", StringType()),
        StructField("line_no", LongType()),
    ]
)


# -- create ----------------------------------------------------------------------------
def create_dataset_at(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Publish the six tables, empty and typed; an existing dataset is left as it is."""
    ds = Dataset(spark, dataset_dir)
    if ds.current() is None:
        run_id = ds.start_run("create")
        tables = {
            name: ds.write_table(run_id, name, spark.createDataFrame([], schema))
            for name, schema in schemas.DATASET_TABLES.items()
        }
        ds.publish(tables, run_id)
    return ds.counts()


def create_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create an empty dataset in a fresh folder of the shared scratch space.

    ``source_dir`` is not read; the signature matches the other dataset jobs.
    """
    return create_dataset_at(spark, fresh_dir(spark, "datasets"))


# -- load ------------------------------------------------------------------------------
def table_frames(cohort: Cohort) -> dict[str, DataFrame]:
    """The six tables, with the shared line classifications kept for the length of a load.

    Subject and annotation lines are small. Of the matrix lines only the narrow status view
    (keys, sample ID, reason) is kept, for samples, visits, rejects and the ledger; the fact
    table is melted in its own pass over the landing lines, since keeping the split fields
    of every line would cost several times the landing data.
    """
    level = StorageLevel.MEMORY_AND_DISK
    cohort.subject_lines = cohort.subject_lines.persist(level)
    cohort.matrix_line_status = cohort.matrix_line_status.persist(level)
    cohort.annotation_lines = cohort.annotation_lines.persist(level)
    return cohort.tables()


def release_frames(cohort: Cohort) -> None:
    for df in (cohort.subject_lines, cohort.matrix_line_status, cohort.annotation_lines):
        df.unpersist()


def _loaded_lines(cohort: Cohort) -> DataFrame:
    return cohort.matrix_line_status.select("layer", "file", "line_no")


class RejectedLines(ValueError):
    """Raised by a strict load when any landing line is rejected."""


def load_dataset_to(
    spark: SparkSession,
    source_dir: str,
    dataset_dir: str,
    overwrite: bool = False,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load the landing tables of ``source_dir`` into the dataset at ``dataset_dir``.

    See ``load_cohort_to``.
    """
    return load_cohort_to(Cohort(spark, source_dir), dataset_dir, overwrite, resume, strict)


def load_cohort_to(
    cohort: Cohort,
    dataset_dir: str,
    overwrite: bool = False,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write the cleaned tables of ``cohort`` into the dataset at ``dataset_dir``.

    * Refuses (``DatasetNotEmpty``) a dataset that holds rows unless ``overwrite``; the
      refusal happens before anything is written.
    * With ``resume``, continues the latest load if it was never published: tables already marked done are
      kept, the rest are written into fresh folders; partial folders of the stopped run are
      never named by a manifest and so never read. Resuming a completed load changes nothing.
    * A missing landing table logs a warning and loads as empty.
    * With ``strict``, any rejected line raises ``RejectedLines`` before anything is written;
      otherwise rejected lines go to the ``rejects`` table.

    Returns ``table_name, n_rows`` for the six tables, counted from the written files.
    """
    ds = Dataset(cohort.spark, dataset_dir)
    run_id = ds.open_run() if resume else None
    if resume and run_id is None and ds.holds_rows():
        return ds.counts()
    if run_id is None and ds.holds_rows() and not overwrite:
        raise DatasetNotEmpty(f"{dataset_dir} already holds rows; request overwrite")
    frames = table_frames(cohort)
    try:
        if strict:
            summary = frames["rejects"].groupBy("source", "reason").count().collect()
            if summary:
                detail = ", ".join(f"{r.source}/{r.reason}: {r['count']}" for r in summary)
                raise RejectedLines(f"rejected lines ({detail}); nothing was written")
        if run_id is None:
            run_id = ds.start_run("load")
        done = ds.done_tables(run_id)
        for name in TABLES:
            if name not in done:
                done[name] = ds.write_table(run_id, name, frames[name])
        if LOADED_LINES not in done:
            done[LOADED_LINES] = ds.write_extra(run_id, LOADED_LINES, _loaded_lines(cohort))
    finally:
        release_frames(cohort)
    # Visit dates come from logs that this load doesn't read.
    current = (ds.current() or {"tables": {}})["tables"]
    kept = {name: current[name] for name in schemas.VISIT_LOG_TABLES if name in current}
    ds.publish(kept | done, run_id)
    return ds.counts()


def load_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole load into a fresh dataset folder; returns the six tables' row counts."""
    return load_dataset_to(spark, source_dir, fresh_dir(spark, "datasets"))


# -- append newly received matrix files ------------------------------------------------
APPEND_TABLES = ("sample", "visits", "abundance", "rejects")


class NewLines(Cohort):
    """A cohort without the matrix lines that a ledger names. Headers are in no ledger, so all stay."""

    def __init__(self, cohort: Cohort, ledger: DataFrame):
        super().__init__(cohort.spark, cohort.source_dir, cohort.layers)
        self.cohort = cohort
        self.ledger = ledger

    def raw_lines(self, source: src.Source) -> DataFrame:
        loaded = self.ledger.filter(F.col("layer") == source.name)
        return self.cohort.raw_lines(source).join(loaded, ["file", "line_no"], "left_anti")


def append_matrix_lines(ds: Dataset, cohort: Cohort) -> DataFrame:
    """Add the matrix lines of ``cohort`` that the dataset has not loaded yet.

    Lines already in the dataset's ledger are skipped, so applying the same lines again adds
    nothing. Samples are inserted only when absent (with their visits); facts and rejects of
    the new lines are appended. Returns ``table_name, n_rows_added``.
    """
    spark = ds.spark
    ledger = ds.extra(LOADED_LINES, LOADED_LINES_SCHEMA)
    key = ["layer", "file", "line_no"]
    status = cohort.matrix_line_status.join(ledger, key, "left_anti").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        existing = ds.table("sample").select("sample_id")
        new_sample = matrices.sample_table(matrices.accepted(status)).join(
            existing, "sample_id", "left_anti"
        )
        parts = {
            "sample": new_sample,
            "visits": matrices.visits_table(new_sample),
            "abundance": NewLines(cohort, ledger).abundance,
            "rejects": matrices.matrix_rejects(status),
        }
        m = ds.current() or {"tables": {}}
        tables = {k: dict(v) for k, v in m["tables"].items()}
        run_id = ds.start_run("append")
        added = {}
        for name, df in parts.items():
            entry = ds.write_table(run_id, name, df)
            added[name] = entry["n_rows"]
            prior = tables.get(name, {"paths": [], "n_rows": 0})
            tables[name] = {
                "paths": prior["paths"] + entry["paths"],
                "n_rows": prior["n_rows"] + entry["n_rows"],
            }
        entry = ds.write_extra(run_id, LOADED_LINES, status.select(*key))
        prior = tables.get(LOADED_LINES, {"paths": [], "n_rows": 0})
        tables[LOADED_LINES] = {
            "paths": prior["paths"] + entry["paths"],
            "n_rows": prior["n_rows"] + entry["n_rows"],
        }
        ds.publish(tables, run_id)
    finally:
        status.unpersist()
    return spark.createDataFrame(
        [(name, int(added[name])) for name in APPEND_TABLES],
        "table_name string, n_rows_added bigint",
    )


DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def append_new_samples(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load matrix lines received before ``cutoff``, then append those received after it.

    The dataset ends equal to a full load of all matrix lines; the result counts the rows the
    second step added to sample, visits, abundance and rejects.
    """
    ds = Dataset(spark, fresh_dir(spark, "datasets"))
    first = ReceivedCohort(spark, source_dir, before=cutoff)
    run_id = ds.start_run("load")
    first.matrix_line_status = first.matrix_line_status.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "sample": ds.write_table(run_id, "sample", first.sample),
            "visits": ds.write_table(run_id, "visits", first.visits),
            "abundance": ds.write_table(run_id, "abundance", first.abundance),
            "rejects": ds.write_table(
                run_id, "rejects", matrices.matrix_rejects(first.matrix_line_status)
            ),
            LOADED_LINES: ds.write_extra(run_id, LOADED_LINES, _loaded_lines(first)),
        }
    finally:
        first.matrix_line_status.unpersist()
    ds.publish(tables, run_id)
    return append_matrix_lines(ds, ReceivedCohort(spark, source_dir, since=cutoff))


# -- subject upsert --------------------------------------------------------------------
def merge_subjects(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge candidate subject rows into a table that keeps their delivery order columns.

    The latest delivery per subject wins (``received_at``, then file, then ``line_no``).
    Taking the latest is associative, commutative and idempotent, so merging in batches, in
    any order, or twice gives the same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    cols = ["subject_id", "race", "sex", "age", "bmi", "sspg_level", "insulin_status"]
    latest = rows.groupBy("subject_id").agg(
        F.max(F.struct("received_at", "file", "line_no", *cols[1:])).alias("w")
    )
    return latest.select(
        "subject_id",
        *[F.col("w")[c].alias(c) for c in cols[1:]],
        F.col("w.received_at").alias("received_at"),
        F.col("w.file").alias("file"),
        F.col("w.line_no").alias("line_no"),
    )


def upsert_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subject table with the latest delivery winning per subject ID."""
    unique = Cohort(spark, source_dir).unique_lines(src.SUBJECTS)
    merged = merge_subjects(None, subjects.upsert_candidates(unique))
    return merged.select(*[f.name for f in schemas.SUBJECT.fields])


# -- text export -----------------------------------------------------------------------
def tsv_line(df: DataFrame) -> DataFrame:
    """One text line per row: columns joined by a tab, NULL as ``None``, empty as nothing."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in df.columns]
    return df.select(F.concat_ws("\t", *cells).alias("value"))


def write_tsv(df: DataFrame, path: str) -> None:
    tsv_line(df).write.mode("errorifexists").text(path)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    if not Files(spark).list_names(path) or not any(
        n.startswith("part-") for n in Files(spark).list_names(path)
    ):
        return spark.createDataFrame([], "line_no bigint, line string")
    return _indexed_lines(spark, path)


def _indexed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text folder with 1-based positions in file-name then line order.

    Part files are numbered in partition order, so for a sorted result this order is the
    sort order. A task reads blocks of files, and Spark's row ids ascend within each. So lines
    are numbered in their block, and only the blocks' sizes are put in order and added up.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    blocks = lines.groupBy("part", "block").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.orderBy("part", "block")) - F.col("n")
    placed = blocks.select("part", "block", "first", before.alias("before"))
    return lines.join(placed, ["part", "block"]).select((F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"), "line")


def export_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the subject table as tab-separated text and read the lines back."""
    path = fresh_dir(spark, "exports") + "/subject"
    write_tsv(Cohort(spark, source_dir).subject, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_query_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a dataset, run the nine questions on it, write each as text, read all back."""
    ds = Dataset(spark, fresh_dir(spark, "datasets"))
    load_dataset_to(spark, source_dir, ds.root)
    results = [
        questions.older_subjects_in(ds),
        questions.bmi_range_in(ds),
        questions.subject_visits_in(ds),
        questions.subjects_with_layer_in(ds),
        questions.peak_kegg_ids_in(ds),
        questions.age_summary_in(ds),
        questions.pathway_counts_in(ds),
        questions.max_abundance_in(ds),
        questions.age_bmi_in(ds),
    ]
    root = fresh_dir(spark, "exports")
    frames = []
    for no, result in enumerate(results, start=1):
        path = f"{root}/q{no}"
        write_tsv(result, path)
        frames.append(
            read_lines_in_order(spark, path).select(
                F.lit(no).cast("int").alias("query_no"), "line_no", "line"
            )
        )
    return matrices.union_all(frames)


# Reference SQL (DuckDB) for the dataset jobs whose results SQL can state.
LOAD_DATASET_SQL = COHORT_TABLES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in TABLES
)

CREATE_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS n_rows" for t in TABLES
)

UPSERT_SUBJECTS_SQL = (
    COHORT_TABLES_SQL
    + """, cand AS (SELECT * FROM subject_data WHERE len(fields) = 7 AND """
    + subjects.SQL_NUMBERS_OK
    + """),
latest AS (SELECT arg_max(fields, (received_at, file, line_no)) AS fields FROM cand GROUP BY fields[1])
SELECT """
    + subjects.SQL_SUBJECT_COLUMNS
    + " FROM latest"
)
