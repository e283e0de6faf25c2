"""The cleaned cohort tables, derived lazily from a folder of landing tables.

``Cohort(spark, source_dir)`` exposes ``subject``, ``sample``, ``visits``, ``abundance``,
``annotation`` and ``rejects`` as DataFrames, plus the intermediate classified lines that
audits and reports need. Nothing runs until an action is called on a result, so a query that
needs only the subject table never scans a matrix.

``omnicohort.sources.dataset.Dataset`` gives the same six tables read back from a written
dataset, so every ``*_in`` query function runs over either.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.functions import strip_line
from omnicohort.operators import annotations, matrices, subjects, visit_log
from omnicohort.session import Files
from omnicohort.sources import lines as src

# Bytes of landing tables whose lines one task melts: about a quarter of a million facts, few enough
# that combining their cells takes little memory and stays fast.
TASK_BYTES = 1 << 19
LEAST_TASK_BYTES = 1 << 18
# Lines of a subject that one task may melt.
SUBJECT_LINES = 500


class Cohort:
    def __init__(self, spark: SparkSession, source_dir: str, layers: tuple[str, ...] = src.LAYERS):
        self.spark = spark
        self.source_dir = source_dir
        self.layers = tuple(layers)

    # -- landing lines -------------------------------------------------------------------
    def raw_lines(self, source: src.Source) -> DataFrame:
        return src.read_lines(self.spark, self.source_dir, source)

    def unique_lines(self, source: src.Source) -> DataFrame:
        return src.unique_lines(self.raw_lines(source), source)

    # -- subjects ------------------------------------------------------------------------
    @cached_property
    def subject_lines(self) -> DataFrame:
        """Subject data lines with ``fields`` and ``reason``."""
        return subjects.classify_subject_lines(self.unique_lines(src.SUBJECTS))

    @cached_property
    def subject(self) -> DataFrame:
        return subjects.subject_table(self.subject_lines)

    # -- matrices ------------------------------------------------------------------------
    def layer_lines(self, layer: str) -> DataFrame:
        """Classified data lines of one matrix layer."""
        source = src.source_for_layer(layer)
        return matrices.classify_matrix_lines(self.unique_lines(source), source)

    @cached_property
    def matrix_lines(self) -> DataFrame:
        """Classified data lines of all loaded layers."""
        return matrices.union_all([self.layer_lines(layer) for layer in self.layers])

    def _lines_by_sample(self, layers: tuple[str, ...], key: str = "sample_id") -> DataFrame:
        sources = [src.source_for_layer(layer) for layer in layers]
        files = Files(self.spark)
        paths = [src.table_path(self.source_dir, source.table) for source in sources]
        n_bytes = sum(files.size(path) for path in paths if files.exists(path))
        # Small tables still use every core.
        few = min(2 * self.spark.sparkContext.defaultParallelism, n_bytes // LEAST_TASK_BYTES)
        tasks = max(1, few, n_bytes // TASK_BYTES)
        return matrices.accepted_by_sample([(source, self.raw_lines(source)) for source in sources], tasks, key)

    @cached_property
    def accepted_matrix_lines(self) -> DataFrame:
        """Accepted data lines of all loaded layers; the lines of a sample share a task."""
        return self._lines_by_sample(self.layers)

    def accepted_layer_lines(self, layer: str) -> DataFrame:
        """``accepted_matrix_lines`` of one layer, read from its landing table only."""
        return self._lines_by_sample((layer,))

    @cached_property
    def matrix_line_status(self) -> DataFrame:
        """Keys, sample ID and reason of every matrix data line (no field arrays)."""
        return matrices.line_status(self.matrix_lines)

    @cached_property
    def sample(self) -> DataFrame:
        return matrices.sample_table(matrices.accepted(self.matrix_line_status))

    @cached_property
    def visits(self) -> DataFrame:
        return matrices.visits_table(self.sample)

    @cached_property
    def abundance(self) -> DataFrame:
        return matrices.melt(self.accepted_matrix_lines)

    @cached_property
    def large_subjects(self) -> list[str]:
        """Subjects with more than ``SUBJECT_LINES`` lines, too many for one task."""
        lines = matrices.union_all([self.raw_lines(src.source_for_layer(layer)) for layer in self.layers])
        sample_id = F.substring_index(strip_line("line"), "\t", 1)
        subjects = lines.filter(F.col("line_no") > 0).select(sample_id.alias("sample_id")).groupBy(
            matrices.subject_of().alias("subject_id")
        )
        return [r.subject_id for r in subjects.count().filter(F.col("count") > SUBJECT_LINES).collect()]

    def subject_abundance(self, layer: str | None = None) -> list[DataFrame]:
        """Facts of one layer or all, with their ``subject_id``, in one part or two.

        The facts of a subject share a task in the first part. Large subjects are in the second,
        where only the facts of a sample do.
        """
        layers = self.layers if layer is None else (layer,)
        ids = ("subject_id", "sample_id")
        lines = self._lines_by_sample(layers, "subject_id")
        if not self.large_subjects:
            return [matrices.melt(lines, ids)]
        large = F.col("subject_id").isin(self.large_subjects)
        spread = self._lines_by_sample(layers).withColumn("subject_id", matrices.subject_of())
        return [matrices.melt(lines.filter(~large), ids), matrices.melt(spread.filter(large), ids)]

    def layer_abundance(self, layer: str) -> DataFrame:
        """Facts of one layer, melted from that layer's lines only."""
        return matrices.melt(self.accepted_layer_lines(layer))

    # -- annotation ----------------------------------------------------------------------
    @cached_property
    def annotation_lines(self) -> DataFrame:
        return annotations.classify_annotation_lines(self.unique_lines(src.ANNOTATION))

    @cached_property
    def annotation(self) -> DataFrame:
        return annotations.annotation_table(self.annotation_lines)

    # -- visit log -----------------------------------------------------------------------
    @cached_property
    def visit_log_lines(self) -> DataFrame:
        return visit_log.classify_visit_lines(self.unique_lines(src.VISIT_LOG))

    @cached_property
    def visit_dates(self) -> DataFrame:
        return visit_log.visit_date_table(self.visit_log_lines)

    # -- rejects -------------------------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        return matrices.union_all(
            [
                subjects.subject_rejects(self.subject_lines),
                matrices.matrix_rejects(self.matrix_line_status),
                annotations.annotation_rejects(self.annotation_lines),
            ]
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "subject": self.subject,
            "sample": self.sample,
            "visits": self.visits,
            "abundance": self.abundance,
            "annotation": self.annotation,
            "rejects": self.rejects,
        }


class ReceivedCohort(Cohort):
    """A cohort over the landing rows received in ``[since, before)``; either end may be open.

    Used to load what had arrived by a date, or to pick up what arrived after one.
    """

    def __init__(self, spark: SparkSession, source_dir: str, since=None, before=None,
                 layers: tuple[str, ...] = src.LAYERS):
        super().__init__(spark, source_dir, layers)
        self.since = since
        self.before = before

    def raw_lines(self, source: src.Source) -> DataFrame:
        df = super().raw_lines(source)
        at = F.col("received_at")
        if self.since is not None:
            df = df.filter(at >= F.lit(self.since))
        if self.before is not None:
            df = df.filter(at < F.lit(self.before))
        return df


# Reference SQL (DuckDB): a WITH clause defining the cleaned tables ``subject``, ``sample``,
# ``visits``, ``abundance``, ``annotation`` and ``rejects`` (plus their intermediate steps)
# over the five landing tables registered as views. Query reference SQL appends a SELECT.
COHORT_TABLES_SQL = (
    "WITH "
    + subjects.SUBJECT_TABLE_SQL
    + ","
    + matrices.MATRIX_TABLES_SQL
    + ","
    + annotations.ANNOTATION_TABLE_SQL
    + """,
rejects AS (
  SELECT 'subjects' AS source, file, line_no, reason, line FROM subject_classified WHERE reason IS NOT NULL
  UNION ALL SELECT layer, file, line_no, reason, line FROM matrix_lines WHERE reason IS NOT NULL
  UNION ALL SELECT 'annotation', file, line_no, reason, line FROM annotation_classified
  WHERE reason IS NOT NULL)
"""
)
