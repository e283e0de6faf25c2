"""Streaming load of matrix lines: facts, rejects, a sample registry and daily counts.

Landing rows of the three matrices arrive as a file stream (``readStream.parquet``). Each
micro-batch is applied by ``foreachBatch`` to a state folder organised like a ``Dataset``:

* ``ledger``: every (layer, file, line_no) already applied, so re-delivered rows and a
  replayed micro-batch add nothing;
* ``headers``: the header of every file seen so far;
* ``pending`` and ``resolved``: data lines that arrived before their file's header, and the
  ones of them later melted once it arrived (or quarantined), so both stay as small as the
  early-arriving lines;
* ``abundance``, ``rejects``, ``registry_log`` and ``daily_log``: the outputs, appended.

Every micro-batch publishes a new manifest with all of its outputs, the ledger included. A
replayed batch finds its lines in the ledger and adds nothing, also under a new checkpoint
folder, and files of a batch that failed half-way are never named by a manifest.

A data line is melted only once its file's header is known. Lines still waiting when the
landing is complete are quarantined with reason ``no_header`` by ``quarantine_headerless``.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from omnicohort import schemas
from omnicohort.functions import is_number, rstrip_line, split_keep_empty, strip_line, utc_day
from omnicohort.operators import matrices, reasons
from omnicohort.sources.dataset import Dataset
from omnicohort.sources.lines import LAYERS, is_data_line

KEY = ["layer", "file", "line_no"]
LEDGER = StructType([StructField(c, t) for c, t in
                     (("layer", StringType()), ("file", StringType()), ("line_no", LongType()))])
HEADERS = StructType([StructField("layer", StringType()), StructField("file", StringType()),
                      StructField("header", ArrayType(StringType()))])
PENDING = StructType([StructField("layer", StringType()), StructField("file", StringType()),
                      StructField("line_no", LongType()), StructField("line", StringType()),
                      StructField("received_at", TimestampType())])
REGISTRY_LOG = StructType([StructField("sample_id", StringType()),
                           StructField("first_received_at", TimestampType())])
DAILY_LOG = StructType([StructField("layer", StringType()), StructField("day", DateType()),
                        StructField("n_lines", LongType()), StructField("n_rejected", LongType()),
                        StructField("n_facts", LongType())])
STATE = {"ledger": LEDGER, "headers": HEADERS, "pending": PENDING, "resolved": LEDGER,
         "registry_log": REGISTRY_LOG, "daily_log": DAILY_LOG}


def matrix_line_stream(spark: SparkSession, landing: dict[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """One streaming frame of landing rows from per-layer folders, tagged with ``layer``."""
    streams = [
        spark.readStream.schema(schemas.LINE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
        .withColumn("layer", F.lit(layer))
        for layer, path in landing.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), streams)


class MatrixStreamLoader:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.ds = Dataset(spark, state_dir)

    # -- reading state -------------------------------------------------------------------
    def _state(self, name: str) -> DataFrame:
        if name in STATE:
            return self.ds.extra(name, STATE[name])
        return self.ds.table(name)

    # -- one micro-batch -----------------------------------------------------------------
    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.groupBy("layer", "file", "line_no", "line").agg(
            F.min("received_at").alias("received_at")
        )
        new = rows.join(self._state("ledger"), KEY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._apply_new(new, epoch_id)
        finally:
            new.unpersist()

    def _apply_new(self, new: DataFrame, epoch_id: int) -> None:
        new_headers = new.filter(F.col("line_no") == 0).select(
            "layer", "file", split_keep_empty(rstrip_line("line"), "\t").alias("header")
        )
        headers = self._state("headers").unionByName(new_headers)
        new_data = new.filter(is_data_line()).select(*PENDING.fieldNames())
        waiting = self._state("pending").join(self._state("resolved"), KEY, "left_anti")
        # Tag where each candidate came from: only lines released from ``pending`` need to be
        # recorded as resolved, so that table stays as small as the early-arriving lines.
        candidates = new_data.withColumn("waited", F.lit(False)).unionByName(
            waiting.withColumn("waited", F.lit(True))
        )
        ready = candidates.join(headers, ["layer", "file"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classified = self._classify(ready)
            accepted = matrices.accepted(classified)
            facts = matrices.melt(accepted)
            fact_days = self._fact_days(accepted)
            rejects = matrices.matrix_rejects(classified)
            reject_days = classified.filter(F.col("reason").isNotNull()).select(
                "layer", utc_day("received_at").alias("day")
            )
            parts = {
                "abundance": facts,
                "rejects": rejects,
                "ledger": new.select(*KEY),
                "headers": new_headers,
                "pending": new_data.join(headers, ["layer", "file"], "left_anti"),
                "resolved": ready.filter("waited").select(*KEY),
                "registry_log": accepted.groupBy("sample_id").agg(
                    F.min("received_at").alias("first_received_at")
                ),
                "daily_log": self._daily(new_data, reject_days, fact_days),
            }
            self._publish(parts, epoch_id)
        finally:
            ready.unpersist()

    @staticmethod
    def _classify(ready: DataFrame) -> DataFrame:
        fields = split_keep_empty(strip_line("line"), "\t")
        with_fields = ready.withColumn("fields", fields)
        sample_id = F.get(F.col("fields"), 0)
        reason = F.when(F.size("fields") > F.size("header"), F.lit(reasons.FIELD_COUNT)).when(
            F.size(split_keep_empty(sample_id, "-")) != 2, F.lit(reasons.SAMPLE_ID)
        )
        return with_fields.select(
            "layer", "file", "line_no", "line", "received_at", "fields", "header",
            sample_id.alias("sample_id"), reason.alias("reason"),
        )

    @staticmethod
    def _fact_days(accepted: DataFrame) -> DataFrame:
        days = accepted.withColumn("day", utc_day("received_at"))
        cells = days.select(
            "layer", "day", F.posexplode(F.arrays_zip("fields", "header")).alias("pos", "cell")
        )
        return cells.filter((F.col("pos") >= 1) & is_number(F.col("cell.fields"))).select(
            "layer", "day"
        )

    @staticmethod
    def _daily(new_data: DataFrame, reject_days: DataFrame, fact_days: DataFrame) -> DataFrame:
        lines = new_data.select("layer", utc_day("received_at").alias("day")).withColumn("k", F.lit(0))
        rej = reject_days.withColumn("k", F.lit(1))
        fac = fact_days.withColumn("k", F.lit(2))
        tagged = lines.unionByName(rej).unionByName(fac)
        return tagged.groupBy("layer", "day").agg(
            F.count(F.when(F.col("k") == 0, 1)).alias("n_lines"),
            F.count(F.when(F.col("k") == 1, 1)).alias("n_rejected"),
            F.count(F.when(F.col("k") == 2, 1)).alias("n_facts"),
        )

    def _publish(self, parts: dict[str, DataFrame], epoch_id: int) -> None:
        m = self.ds.current() or {"tables": {}}
        tables = {k: dict(v) for k, v in m["tables"].items()}
        run_id = self.ds.start_run(f"epoch-{epoch_id}")
        for name, df in parts.items():
            if name in schemas.DATASET_TABLES:
                entry = self.ds.write_table(run_id, name, df)
            else:
                entry = self.ds.write_extra(run_id, name, df)
            prior = tables.get(name, {"paths": [], "n_rows": 0})
            tables[name] = {"paths": prior["paths"] + entry["paths"],
                            "n_rows": prior["n_rows"] + entry["n_rows"]}
        self.ds.publish(tables, run_id)

    # -- running -------------------------------------------------------------------------
    def run(self, landing: dict[str, str], checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
        """Apply every landing file present now, resuming from the checkpoint, then stop."""
        query = (
            matrix_line_stream(self.spark, landing, max_files_per_trigger)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def quarantine_headerless(self) -> None:
        """Reject the data lines whose file never delivered a header (``no_header``)."""
        waiting = self._state("pending").join(self._state("resolved"), KEY, "left_anti")
        waiting = waiting.join(self._state("headers"), ["layer", "file"], "left_anti")
        rejects = waiting.select(
            F.col("layer").alias("source"), "file", "line_no",
            F.lit(reasons.NO_HEADER).alias("reason"), "line",
        )
        days = waiting.select("layer", utc_day("received_at").alias("day"))
        daily = days.groupBy("layer", "day").agg(
            F.lit(0).cast("bigint").alias("n_lines"),
            F.count("*").alias("n_rejected"),
            F.lit(0).cast("bigint").alias("n_facts"),
        )
        m = self.ds.current() or {"tables": {}}
        tables = {k: dict(v) for k, v in m["tables"].items()}
        run_id = self.ds.start_run("quarantine")
        for name, df in (("rejects", rejects), ("resolved", waiting.select(*KEY)), ("daily_log", daily)):
            entry = (self.ds.write_table(run_id, name, df) if name in schemas.DATASET_TABLES
                     else self.ds.write_extra(run_id, name, df))
            prior = tables.get(name, {"paths": [], "n_rows": 0})
            tables[name] = {"paths": prior["paths"] + entry["paths"],
                            "n_rows": prior["n_rows"] + entry["n_rows"]}
        self.ds.publish(tables, run_id)

    # -- results -------------------------------------------------------------------------
    def abundance(self) -> DataFrame:
        return self._state("abundance")

    def rejects(self) -> DataFrame:
        return self._state("rejects")

    def registry(self) -> DataFrame:
        log = self._state("registry_log")
        first = log.groupBy("sample_id").agg(F.min("first_received_at").alias("first_received_at"))
        return first.select(
            "sample_id",
            matrices.subject_of().alias("subject_id"),
            matrices.visit_of().alias("visit_id"),
            "first_received_at",
        )

    def daily_counts(self) -> DataFrame:
        log = self._state("daily_log")
        totals = log.groupBy("layer", "day").agg(
            F.sum("n_lines").cast("bigint").alias("n_lines"),
            F.sum("n_rejected").cast("bigint").alias("n_rejected"),
            F.sum("n_facts").cast("bigint").alias("n_facts"),
        )
        return totals.filter(F.col("n_lines") > 0)


__all__ = ["LAYERS", "MatrixStreamLoader", "matrix_line_stream"]


# Reference SQL (DuckDB) for the final state of the streamed registry and daily counts,
# appended to ``omnicohort.cohort.COHORT_TABLES_SQL``.
SAMPLE_REGISTRY_SQL = """SELECT sample_id, split_part(sample_id, '-', 1) AS subject_id,
  split_part(sample_id, '-', 2) AS visit_id, timezone('UTC', min(received_at)) AS first_received_at
FROM accepted_lines GROUP BY sample_id"""

DAILY_INGEST_COUNTS_SQL = """, fact_days AS (
  SELECT layer, day, count(*) AS n FROM (
    SELECT layer, CAST(timezone('UTC', received_at) AS DATE) AS day, fields,
      unnest(range(1, len(fields))) AS i FROM accepted_lines)
  WHERE regexp_full_match(fields[i + 1], '(?i) *(?:[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?inf(?:inity)?|nan) *')
  GROUP BY 1, 2)
SELECT m.layer, m.day, count(*) AS n_lines, count(*) FILTER (WHERE m.reason IS NOT NULL) AS n_rejected,
  coalesce(max(f.n), 0) AS n_facts
FROM (SELECT layer, CAST(timezone('UTC', received_at) AS DATE) AS day, reason FROM matrix_lines) m
LEFT JOIN fact_days f ON m.layer = f.layer AND m.day = f.day
GROUP BY 1, 2"""
