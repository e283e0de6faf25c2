"""A written cohort dataset: cleaned tables published through numbered manifests.

Layout under the dataset folder::

    _manifests/0000000001.json     one file per publish; the highest number is current
    runs/<run_id>/_run.json        written when a load starts
    runs/<run_id>/_done/<table>.json   written once a table's files are complete
    runs/<run_id>/<table>/<attempt>/   the table's Parquet files (abundance by layer)

A manifest names, per table, the folders that make it up and their row counts. Readers
only ever read folders named by the current manifest, so a load that stops part-way leaves
nothing readable, a reload replaces every table at once by publishing a new manifest, and an
append adds a folder to a table. Earlier versions simply stop being current, and their removal
is left to the operator's retention policy. Only jobs that rewrite a table to be rid of its old
files remove them, and then only what the same process wrote: see ``remove_replaced``.
"""

from __future__ import annotations

import logging
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort import schemas
from omnicohort.session import Files
from omnicohort.sources.lines import LAYERS

log = logging.getLogger(__name__)

MANIFESTS = "_manifests"
RUNS = "runs"
STORED_TABLES = schemas.DATASET_TABLES | schemas.VISIT_LOG_TABLES


class DatasetNotEmpty(RuntimeError):
    """Raised when a load would write into a dataset that already holds rows."""


def write_facts(facts: DataFrame, path: str) -> None:
    """Write facts in a new folder, partitioned by layer.

    Each layer is written by itself. Written together, the facts of every task would first be
    sorted by their layer, all of them in memory.
    """
    for layer in LAYERS:
        of_layer = facts.filter(F.col("layer") == layer).drop("layer")
        of_layer.write.mode("errorifexists").parquet(f"{path}/layer={layer}")


class Dataset:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)

    # -- manifests -----------------------------------------------------------------------
    def _manifest_names(self) -> list[str]:
        return [n for n in self.files.list_names(f"{self.root}/{MANIFESTS}") if n.endswith(".json")]

    def current(self) -> dict | None:
        names = self._manifest_names()
        if not names:
            return None
        return self.files.read_json(f"{self.root}/{MANIFESTS}/{names[-1]}")

    def holds_rows(self) -> bool:
        m = self.current()
        return bool(m) and any(t["n_rows"] for t in m["tables"].values())

    def publish(self, tables: dict[str, dict], run_id: str, replaces: dict | None = None) -> dict:
        """Make ``tables`` current in one step: write the next manifest number.

        A job that rewrites tables names the manifest it started from as ``replaces``; if
        another one was published since, nothing is, and the job has to be repeated.
        """
        names = self._manifest_names()
        seq = int(names[-1].split(".")[0]) + 1 if names else 1
        if replaces is not None and seq != replaces["seq"] + 1:
            raise RuntimeError(f"{self.root} changed while its tables were rewritten; repeat the job")
        manifest = {"seq": seq, "run_id": run_id, "tables": tables}
        if not self.files.write_json_once(f"{self.root}/{MANIFESTS}/{seq:010d}.json", manifest):
            raise RuntimeError(f"manifest {seq} of {self.root} was published concurrently")
        return manifest

    # -- runs ----------------------------------------------------------------------------
    def start_run(self, kind: str = "load") -> str:
        run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.files.write_json_once(f"{self.root}/{RUNS}/{run_id}/_run.json", {"kind": kind})
        return run_id

    def open_run(self, kind: str = "load") -> str | None:
        """The latest started run of a kind, if it was never published."""
        runs = [r for r in self.files.list_names(f"{self.root}/{RUNS}")
                if self.files.exists(f"{self.root}/{RUNS}/{r}/_run.json")
                and self.files.read_json(f"{self.root}/{RUNS}/{r}/_run.json")["kind"] == kind]
        if not runs:
            return None
        published = {self.files.read_json(f"{self.root}/{MANIFESTS}/{n}")["run_id"]
                     for n in self._manifest_names()}
        latest = runs[-1]
        return None if latest in published else latest

    def done_tables(self, run_id: str) -> dict[str, dict]:
        folder = f"{self.root}/{RUNS}/{run_id}/_done"
        return {
            n[: -len(".json")]: self.files.read_json(f"{folder}/{n}")
            for n in self.files.list_names(folder)
            if n.endswith(".json")
        }

    def attempt_path(self, run_id: str, table: str) -> str:
        return self.files.new_folder(f"{self.root}/{RUNS}/{run_id}/{table}")

    def write_table(self, run_id: str, table: str, df: DataFrame, **options) -> dict:
        """Write one table's files into a fresh attempt folder, count them back, mark done.

        ``options`` go to the Parquet writer; facts written with any must be sorted by layer.
        """
        path = self.attempt_path(run_id, table)
        rows = df.select(*[f.name for f in STORED_TABLES[table].fields])
        if table == "abundance" and not options:
            write_facts(rows, path)
        else:
            writer = rows.write.mode("errorifexists").options(**options)
            (writer.partitionBy("layer") if table == "abundance" else writer).parquet(path)
        n_rows = self.read_paths(table, [path]).count()
        entry = {"paths": [path], "n_rows": n_rows}
        self.files.write_json_once(f"{self.root}/{RUNS}/{run_id}/_done/{table}.json", entry)
        return entry

    def write_extra(self, run_id: str, name: str, df: DataFrame) -> dict:
        """Write an auxiliary table (not one of the six), such as a ledger of loaded lines."""
        path = self.attempt_path(run_id, name)
        df.write.mode("errorifexists").parquet(path)
        return {"paths": [path], "n_rows": self.spark.read.parquet(path).count()}

    # -- replaced files ------------------------------------------------------------------
    def rows_by_folder(self, table: str, condition: Column) -> dict[str, int]:
        """How many rows meet a condition in each of a table's current folders that has any."""
        paths = ((self.current() or {"tables": {}})["tables"].get(table) or {"paths": []})["paths"]
        folder = F.regexp_extract(F.input_file_name(), rf"/{RUNS}/[^/]+/{table}/([0-9a-f]+)/", 1)
        found = self.read_paths(table, paths).filter(condition).groupBy(folder.alias("folder")).count()
        names = {p.rpartition("/")[2]: p for p in paths}
        return {names[r["folder"]]: r["count"] for r in found.collect()}

    def remove_replaced(self) -> list[str]:
        """Remove table folders that the current manifest doesn't name: replaced versions and
        files of stopped writes.

        Only folders that this process wrote are removed. The others are returned and named in a
        warning, for whoever runs the storage to delete.
        """
        current = {p for t in (self.current() or {"tables": {}})["tables"].values() for p in t["paths"]}
        left = []
        for run in self.files.list_names(f"{self.root}/{RUNS}"):
            for table in self.files.list_names(f"{self.root}/{RUNS}/{run}"):
                if table.startswith("_"):
                    continue
                for name in self.files.list_names(f"{self.root}/{RUNS}/{run}/{table}"):
                    path = f"{self.root}/{RUNS}/{run}/{table}/{name}"
                    if path not in current and not self.files.remove_own(path):
                        left.append(path)
        if left:
            log.warning("replaced folders of earlier runs remain and should be deleted: %s", ", ".join(left))
        return left

    # -- reading -------------------------------------------------------------------------
    def read_paths(self, table: str, paths: list[str]) -> DataFrame:
        schema = STORED_TABLES[table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        cols = [F.col(f.name) for f in schema.fields]
        if table == "abundance":
            # Each folder is partitioned by layer on its own, so each is read with its own
            # partition discovery and the folders are unioned.
            parts = [self.spark.read.schema(schema).parquet(p).select(*cols) for p in paths]
            return reduce(lambda a, b: a.unionByName(b), parts)
        return self.spark.read.schema(schema).parquet(*paths).select(*cols)

    def table(self, name: str) -> DataFrame:
        m = self.current()
        paths = m["tables"][name]["paths"] if m and name in m["tables"] else []
        return self.read_paths(name, paths)

    def extra(self, name: str, schema) -> DataFrame:
        m = self.current()
        paths = m["tables"][name]["paths"] if m and name in m["tables"] else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def counts(self) -> DataFrame:
        """``table_name, n_rows`` of the six tables in the current manifest."""
        m = self.current() or {"tables": {}}
        rows = [(t, int(m["tables"].get(t, {}).get("n_rows", 0))) for t in schemas.DATASET_TABLES]
        return self.spark.createDataFrame(rows, schemas.TABLE_COUNT)

    # the cleaned tables, so that every query runs over a written dataset as well
    @property
    def subject(self) -> DataFrame:
        return self.table("subject")

    @property
    def sample(self) -> DataFrame:
        return self.table("sample")

    @property
    def visits(self) -> DataFrame:
        return self.table("visits")

    @property
    def abundance(self) -> DataFrame:
        return self.table("abundance")

    def layer_abundance(self, layer: str) -> DataFrame:
        # A filter on the partition column prunes the other layers' folders.
        return self.abundance.filter(F.col("layer") == layer)

    @property
    def annotation(self) -> DataFrame:
        return self.table("annotation")

    @property
    def rejects(self) -> DataFrame:
        return self.table("rejects")

    @property
    def visit_dates(self) -> DataFrame:
        return self.table("visit_dates")
