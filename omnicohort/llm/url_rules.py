"""Allow and block rules for page addresses, by a sort-merge range join.

A rule names a host and a path, and covers that host, all its subdomains and every path that
begins with the rule's. Written with its labels reversed (``net.example.blog.``), a host's
subdomains are exactly the keys that begin with the host's own: an interval. Rules and pages
are sorted by that key together, and one sweep keeps the stack of rules whose interval it is
in. Of those whose path fits the page's, the longest decides.

Pages are dealt out by ranges of (key, path, id), so that a host with a large part of all pages
spreads over many tasks. A rule is sent to each range that its interval touches, of which it can
start or end in two and fill the others. The boundaries come from a bounded sample of keys; they
only balance the work, and every page is judged whatever they are.

Null addresses and ones without ``://`` have an empty host and path, and no rule fits them.
Repeated rows and rows without an id are judged one by one. Between rules of equal length the one with the longer
host wins, then ``block``. Columns other than id and url are ignored.
"""

from __future__ import annotations

import functools
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm.tables import read_table

DEFAULT_VERDICT = "allow"
#: Keys sampled for each range, and the ranges for each shuffle partition.
SAMPLED = 50
RANGES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules of the page query: host and path, and what they say.
PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def reversed_host(host: Column) -> Column:
    """The host's labels from last to first, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _host(key: str) -> str:
    return ".".join(reversed(key[:-1].split(".")))


def _sweep(frames):
    """Judges pages sorted with the rules by (range, key); a rule comes before the pages it covers."""
    place, stack = None, []
    for frame in frames:
        judged = []
        for row in frame.itertuples(index=False):
            if row.range != place:
                place, stack = row.range, []
            while stack and not row.key.startswith(stack[-1].key):
                stack.pop()
            if row.is_page:
                fitting = [r for r in stack if row.path.startswith(r.path)]
                best = max(fitting, key=lambda r: (len(r.rule), len(r.key), r.verdict == "block"), default=None)
                judged.append((row.id, _host(row.key), row.path, best and best.rule, best.verdict if best else DEFAULT_VERDICT))
            else:
                stack.append(row)
        yield pd.DataFrame(judged, columns=["id", "host", "path", "rule", "verdict"])


def _page_ranges(frames, boundaries: list[str]):
    for frame in frames:
        yield frame[["key", "path", "id"]].assign(is_page=True, range=[bisect_right(boundaries, p) for p in frame.position])


def _rule_ranges(frames, boundaries: list[str]):
    for frame in frames:
        ranges = [range(bisect_right(boundaries, k), bisect_right(boundaries, k + chr(0x10FFFF)) + 1) for k in frame.key]
        yield frame.assign(is_page=False, range=ranges).explode("range").astype({"range": "int32"})


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule`` (as host and path; null if
    none fits) and ``verdict``. ``rules`` has ``host``, ``path`` (from its ``/``) and ``verdict``."""
    spark = pages.sparkSession
    kind = pages.schema[id_col].dataType.simpleString()
    host, path = host_and_path(F.col(url_col).cast("string"))
    # As text, since pandas would turn whole numbers beside rules, which have none, into rounded ones.
    keyed = pages.select(F.col(id_col).cast("string").alias("id"), host.alias("host"), path.alias("path")).withColumn("key", reversed_host(F.col("host")))
    # The id's hash spreads pages of one address; the key comes first, so intervals stay whole.
    keyed = keyed.withColumn("position", F.concat_ws("\x00", "key", "path", F.hex(F.xxhash64("id"))))

    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED * ranges / max(pages.count(), 1))
    sample = sorted(r[0] for r in keyed.select("position").sample(fraction, seed=1).collect())
    boundaries = [sample[k * len(sample) // ranges] for k in range(1, ranges)] if sample else []

    placed = keyed.select("key", "path", "id", "position").mapInPandas(
        functools.partial(_page_ranges, boundaries=boundaries), "key string, path string, id string, is_page boolean, range int"
    )
    rule_host = F.translate(F.col("host"), UPPER, LOWER)
    spread = rules.select(reversed_host(rule_host).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict").mapInPandas(
        functools.partial(_rule_ranges, boundaries=boundaries),
        "key string, path string, rule string, verdict string, is_page boolean, range int",
    )
    together = placed.unionByName(spread, allowMissingColumns=True).repartition("range").sortWithinPartitions("range", "key", "is_page")
    judged = together.mapInPandas(_sweep, "id string, host string, path string, rule string, verdict string")
    return judged.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judges the addresses of all pages by ``PAGE_RULES``."""
    rules = [(*rule.partition("/")[::2], verdict) for rule, verdict in PAGE_RULES]
    rules = spark.createDataFrame([(host, "/" + path, verdict) for host, path, verdict in rules], "host string, path string, verdict string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)
