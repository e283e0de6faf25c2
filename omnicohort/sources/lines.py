"""Reading the landing tables of delivered text lines.

Each landing table holds one row per line of a delivered file: ``file``, ``line_no``,
``line`` and ``received_at``. A file delivered twice under the same name produces identical
rows for the same ``(file, line_no)``; those copies are one line.

The first step of every loader is ``unique_lines``, which collapses those copies. Lines of a
matrix are shuffled by ``file``, so that attaching their own file's header needs no second
exchange; a matrix file holds a few hundred lines at most. Subject and annotation files can be
of any size and need no header, so their lines spread over all tasks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort import schemas
from omnicohort.functions import rstrip_line, split_keep_empty, strip_line

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """One kind of delivered file."""

    name: str  # the value written to ``rejects.source``
    table: str  # landing table name
    delimiter: str  # Java regex for ``split``


SUBJECTS = Source("subjects", "subject_lines", ",")
TRANSCRIPTOME = Source("transcriptome", "transcriptome_lines", "\t")
PROTEOME = Source("proteome", "proteome_lines", "\t")
METABOLOME = Source("metabolome", "metabolome_lines", "\t")
ANNOTATION = Source("annotation", "annotation_lines", ",")
VISIT_LOG = Source("visit_log", "visit_log_lines", ",")

# The three sample-by-entity matrices; the source name is also the ``layer`` value.
MATRICES = (TRANSCRIPTOME, PROTEOME, METABOLOME)
ALL_SOURCES = (SUBJECTS, TRANSCRIPTOME, PROTEOME, METABOLOME, ANNOTATION)
LAYERS = tuple(m.name for m in MATRICES)


def source_for_layer(layer: str) -> Source:
    for m in MATRICES:
        if m.name == layer:
            return m
    raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_lines(spark: SparkSession, source_dir: str, source: Source) -> DataFrame:
    """Read one landing table with its fixed schema.

    A missing table logs a warning and yields an empty frame, so that the other sources of
    a load still proceed.
    """
    path = table_path(source_dir, source.table)
    try:
        df = spark.read.schema(schemas.LINE).parquet(path)
        df.schema  # resolve now so that a missing path is reported here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        log.warning("source %s not found at %s; loading it as empty", source.name, path)
        return spark.createDataFrame([], schemas.LINE)


def unique_lines(lines: DataFrame, source: Source) -> DataFrame:
    """One row per ``(file, line_no)``: collapse copies from repeated deliveries.

    Matrix lines are hash-partitioned by ``file`` once, which later steps on a file reuse.
    """
    if source in MATRICES:
        lines = lines.repartition("file")
    return lines.groupBy("file", "line_no", "line").agg(F.min("received_at").alias("received_at"))


def is_data_line(line_no: Column | None = None, line: Column | None = None) -> Column:
    """A data line is past line 0 and not blank once stripped."""
    line_no = F.col("line_no") if line_no is None else line_no
    line = F.col("line") if line is None else line
    return (line_no > 0) & (strip_line(line) != "")


def data_lines(unique: DataFrame, source: Source) -> DataFrame:
    """Data lines with their fields: the stripped text split on the source's delimiter."""
    return unique.filter(is_data_line()).withColumn(
        "fields", split_keep_empty(strip_line("line"), _split_regex(source.delimiter))
    )


def header_lines(unique: DataFrame, source: Source) -> DataFrame:
    """Line 0 of each file, right-stripped and split: ``file, header``."""
    return unique.filter(F.col("line_no") == 0).select(
        "file",
        split_keep_empty(rstrip_line("line"), _split_regex(source.delimiter)).alias("header"),
    )


def _split_regex(delimiter: str) -> str:
    return "[|]" if delimiter == "|" else delimiter
