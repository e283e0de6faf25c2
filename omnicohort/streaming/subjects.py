"""Streaming upsert of subject lines: the latest delivery per subject wins.

Subject landing rows arrive as a file stream. Of each micro-batch's candidate lines (seven
fields, numbers valid) the latest delivery per subject ID, by (``received_at``, file,
``line_no``), is appended to a log published through a manifest, and the table is the latest
row per subject over that log. A replayed batch appends rows that change nothing, so a stream
can stop anywhere, and a late-arriving older line never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from omnicohort import schemas
from omnicohort.functions import split_keep_empty, strip_line
from omnicohort.operators import subjects
from omnicohort.plans.dataset import merge_subjects
from omnicohort.sources.dataset import Dataset
from omnicohort.sources.lines import is_data_line

LOG = "subject_log"
LOG_SCHEMA = StructType(
    list(schemas.SUBJECT.fields)
    + [
        StructField("received_at", TimestampType()),
        StructField("file", StringType()),
        StructField("line_no", LongType()),
    ]
)


def subject_candidates(lines: DataFrame) -> DataFrame:
    """Seven-field subject data lines whose numbers pass, typed, with delivery order."""
    with_fields = lines.filter(is_data_line()).withColumn(
        "fields", split_keep_empty(strip_line("line"), ",")
    )
    return with_fields.filter(
        (F.size("fields") == subjects.N_FIELDS) & subjects.numbers_ok()
    ).select("received_at", "file", "line_no", *subjects.subject_row())


class SubjectStreamUpsert:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.ds = Dataset(spark, state_dir)

    def apply_batch(self, lines: DataFrame, epoch_id: int) -> None:
        columns = ["race", "sex", "age", "bmi", "sspg_level", "insulin_status"]
        order = ["received_at", "file", "line_no"]
        latest = subject_candidates(lines).groupBy("subject_id").agg(F.max(F.struct(*order, *columns)).alias("w"))
        rows = latest.select("subject_id", *(F.col("w")[c].alias(c) for c in columns + order))
        m = self.ds.current() or {"tables": {}}
        tables = {k: dict(v) for k, v in m["tables"].items()}
        run_id = self.ds.start_run(f"epoch-{epoch_id}")
        entry = self.ds.write_extra(run_id, LOG, rows)
        prior = tables.get(LOG, {"paths": [], "n_rows": 0})
        tables[LOG] = {"paths": prior["paths"] + entry["paths"], "n_rows": prior["n_rows"] + entry["n_rows"]}
        self.ds.publish(tables, run_id)

    def run(self, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
        """Apply every subject landing file present now, resuming from the checkpoint."""
        lines = (
            self.spark.readStream.schema(schemas.LINE)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )
        query = (
            lines.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def table(self) -> DataFrame:
        """The subject table: the latest logged row per subject."""
        log = self.ds.extra(LOG, LOG_SCHEMA)
        return merge_subjects(None, log).select(*[f.name for f in schemas.SUBJECT.fields])
