"""Session helpers: building a session, the shared scratch folder, and small file operations.

Jobs that must cut lineage or keep progress write under the shared folder the cluster names
in ``spark.checkpoint.dir``. It is read from the session; only when it is unset (a local
session, as in tests) is a local folder chosen and set.
"""

from __future__ import annotations

import json
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(app_name: str = "omnicohort", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC timestamps."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a temporary folder. On a cluster each executor would write
    to its own disk, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="omnicohort-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return Files(spark).new_folder(f"{shared_dir(spark)}/omnicohort/{purpose}")


class Files:
    """Small-file operations through the Hadoop FileSystem of a path (HDFS, S3, local)."""

    #: Folders that this process named itself, the only ones that it may remove.
    _own: set[str] = set()

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_names(self, folder: str) -> list[str]:
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def new_folder(self, parent: str) -> str:
        """The path of a new, unused folder under ``parent``, which this process may remove later."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def remove_own(self, path: str) -> bool:
        """Remove a folder that this process made; any other is left, giving False."""
        if path not in self._own:
            return False
        fs, p = self._fs(path)
        fs.delete(p, True)
        self._own.discard(path)
        return True

    def size(self, path: str) -> int:
        """The bytes of all files under a folder."""
        fs, p = self._fs(path)
        return int(fs.getContentSummary(p).getLength())

    def write_json_once(self, path: str, payload: dict) -> bool:
        """Create ``path`` holding ``payload``; False when it already exists.

        The file is written under a hidden name and renamed, so a stopped write leaves no half
        of it under its own name.
        """
        fs, p = self._fs(path)
        if fs.exists(p):
            return False
        data = json.dumps(payload, sort_keys=True).encode("utf-8")
        hidden = self._fs(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")[1]
        out = fs.create(hidden, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        return bool(fs.rename(hidden, p))

    def read_json(self, path: str) -> dict:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)
