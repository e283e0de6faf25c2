"""Fixed schemas of the landing tables and of the cleaned dataset tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per line of a delivered text file, as it landed.
LINE = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

SUBJECT = StructType(
    [
        StructField("subject_id", StringType()),
        StructField("race", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("bmi", DoubleType()),
        StructField("sspg_level", DoubleType()),
        StructField("insulin_status", StringType()),
    ]
)

SAMPLE = StructType(
    [
        StructField("sample_id", StringType()),
        StructField("subject_id", StringType()),
        StructField("visit_id", StringType()),
    ]
)

VISITS = StructType(
    [
        StructField("visit_id", StringType()),
        StructField("subject_id", StringType()),
    ]
)

ABUNDANCE = StructType(
    [
        StructField("layer", StringType()),
        StructField("sample_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("abundance", DoubleType()),
    ]
)

ANNOTATION = StructType(
    [
        StructField("peak_id", StringType()),
        StructField("metabolite_name", StringType()),
        StructField("kegg_id", StringType()),
        StructField("hmdb_id", StringType()),
        StructField("chemical_class", StringType()),
        StructField("pathway", StringType()),
    ]
)

REJECTS = StructType(
    [
        StructField("source", StringType()),
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("line", StringType()),
    ]
)

# One dated visit per subject and visit ID, cleaned from the clinics' visit logs.
VISIT_DATE = StructType(
    [
        StructField("subject_id", StringType()),
        StructField("visit_id", StringType()),
        StructField("visit_date", DateType()),
    ]
)

TABLE_COUNT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("n_rows", LongType()),
    ]
)

# The six tables of a cleaned dataset, in load order.
DATASET_TABLES = {
    "subject": SUBJECT,
    "sample": SAMPLE,
    "visits": VISITS,
    "abundance": ABUNDANCE,
    "annotation": ANNOTATION,
    "rejects": REJECTS,
}

# Tables that a visit log load adds to a dataset.
VISIT_LOG_TABLES = {"visit_dates": VISIT_DATE, "visit_log_rejects": REJECTS}
