"""Reading the text tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from omnicohort.session import Files, fresh_dir

#: Where ``materialise`` wrote what a DataFrame reads.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def materialise(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Writes a result to the shared folder and reads it back, so that a lost executor or a
    second use costs a read and not the work before it.

    With ``folders``, rows lie in a folder for each value of these columns, so that a filter on
    them reads nothing else."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.partitionBy(*folders).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Removes what ``materialise`` wrote, once nothing reads it any more."""
    Files(stored.sparkSession).remove_own(_folders.pop(stored))
