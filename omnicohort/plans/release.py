"""A shareable copy of the dataset: pseudonyms instead of IDs, and no small demographic groups."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.cohort import Cohort
from omnicohort.functions import finite_or_null
from omnicohort.operators import matrices
from omnicohort.session import fresh_dir
from omnicohort.sources.dataset import write_facts

# Subjects who must share their age band, sex and race for these to be released.
LEAST_GROUP = 5
AGE_BAND = 10
# Hexadecimal digits of a pseudonym: 128 bits, so that no two IDs ever share one.
DIGITS = 32
HASH_BLOCK = 64


class Pseudonyms:
    """Names derived from IDs by a keyed hash (HMAC with SHA-256), in Spark's own functions.

    Subject IDs are short, so a plain hash could be undone by hashing every possible ID; with a
    key that takes the key. The key reaches the executors as the result of a subquery: written
    as a literal it would stand in query plans, and so in logs.
    """

    def __init__(self, spark: SparkSession, secret: str):
        key = secret.encode("utf-8")
        key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
        inner, outer = (bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
        self._keys = spark.createDataFrame([(inner, outer)], "inner_key binary, outer_key binary")

    def _keyed(self, text: Column) -> Column:
        inner, outer = (self._keys.select(c).scalar() for c in ("inner_key", "outer_key"))
        first = F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256)
        return F.substring(F.sha2(F.concat(outer, F.unhex(first)), 256), 1, DIGITS)

    def subject(self, subject_id: Column) -> Column:
        return self._keyed(F.concat(F.lit("subject:"), subject_id))

    def sample(self, sample_id: Column) -> Column:
        """``SUBJECT-VISIT`` with a pseudonym in each part, so that subjects are still found by it."""
        return F.concat_ws("-", self.subject(F.substring_index(sample_id, "-", 1)), self._keyed(F.concat(F.lit("visit:"), sample_id)))


def released_subjects(subject: DataFrame, pseudonyms: Pseudonyms, k: int) -> DataFrame:
    """``pseudonym, age_band, sex, race, insulin_status``; the middle three are NULL in groups under ``k``."""
    band = F.try_multiply(F.floor(finite_or_null("age") / AGE_BAND).cast("bigint"), F.lit(AGE_BAND).cast("bigint"))
    rows = subject.select(
        pseudonyms.subject(F.col("subject_id")).alias("pseudonym"), band.alias("age_band"), "sex", "race", "insulin_status"
    )
    group = ["age_band", "sex", "race"]
    # A count joined back, as one group may hold much of the cohort; few groups remain.
    large = rows.groupBy(*group).count().filter(F.col("count") >= k).select(*(F.col(c).alias(f"of_{c}") for c in group), F.lit(True).alias("large"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group]
    return rows.join(large, same, "left").select(
        "pseudonym", *(F.when(F.col("large"), F.col(c)).alias(c) for c in group), "insulin_status"
    )


def release_deidentified_to(cohort: Cohort, release_dir: str, secret: str, k: int = LEAST_GROUP) -> DataFrame:
    """Write ``subject``, ``sample`` and ``abundance`` of a cohort under pseudonyms; returns the
    subjects, read back.

    The same secret gives the same pseudonyms in every release. Sample IDs are replaced on the
    delivered lines, before a line becomes thousands of facts. Refused lines and file names
    aren't released, as they may hold IDs.
    """
    spark = cohort.spark
    pseudonyms = Pseudonyms(spark, secret)
    renamed = pseudonyms.sample(F.col("sample_id"))
    released_subjects(cohort.subject, pseudonyms, k).write.mode("errorifexists").parquet(f"{release_dir}/subject")
    sample = cohort.sample.select(renamed.alias("sample_id"))
    sample.select("sample_id", matrices.subject_of().alias("subject_id"), matrices.visit_of().alias("visit_id")).write.mode(
        "errorifexists"
    ).parquet(f"{release_dir}/sample")
    facts = matrices.melt(cohort.accepted_matrix_lines.withColumn("sample_id", renamed))
    write_facts(facts, f"{release_dir}/abundance")
    return spark.read.parquet(f"{release_dir}/subject")


def release_deidentified(spark: SparkSession, source_dir: str, secret: str | None = None, k: int = LEAST_GROUP) -> DataFrame:
    """Release the cohort of ``source_dir`` into a fresh folder.

    Without a secret a random one is used and forgotten, so that this release can't be linked to
    any other.
    """
    return release_deidentified_to(Cohort(spark, source_dir), fresh_dir(spark, "releases"), secret or secrets.token_hex(32), k)
