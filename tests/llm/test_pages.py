"""Page operators against plain Python versions, on small tables with odd rows."""

import base64
import hashlib
from collections import Counter

from pyspark.sql import functions as F

from omnicohort.llm import url_rules, warc
from omnicohort.session import fresh_dir

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block")]
# Invented addresses and the rule that fits each.
URLS = [
    (None, None),
    ("no scheme", None),
    ("http://NET/", "net/"),
    ("http://fnet/a", None),
    ("https://x.example.net/en/1?q#f", "example.net/en/"),
    ("https://x.example.net/de/1", "net/"),
    ("https://b.a.example.net/en/1", "example.net/en/"),
    ("https://b.a.example.net/de/1", "a.example.net/"),
    ("http://net?x=/", None),
]


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    # Ids that a 64-bit float can't hold, and none at all.
    ids = [None, *(2**60 + 1 + i for i in range(1, len(URLS)))]
    rows = [(i, u, "host") for i, (u, _) in zip(ids, URLS)] * 2
    judged = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules)
    verdicts = {h + p: v for h, p, v in RULES}
    expected = Counter((i, rule, verdicts.get(rule, "allow")) for i, (_, rule) in zip(ids, URLS) for _ in range(2))
    assert Counter((r.page_id, r.rule, r.verdict) for r in judged.collect()) == expected


def test_archive_round_trip(spark):
    rows = [(1, None, None), (2, "", "x"), (2, "", "x"), (3, "http://a/\r\nX: y", "x"), (4, "http://a/", "é" * 9), (5, "q", ""), (6, "http://é/ü?q", "a\r\n\r\nb")]
    rows += [(2**60 + 1, "http://b/", "big"), (2**60 + 3, "http://b/", "big"), (None, "http://b/", "big"), (None, "c", "no id"), (None, "c", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_dir(spark, "archive")
    directory = warc.write_archive(pages, folder)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key")).distinct()
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max((x for x in (i, largest.get(html or "")) if x is not None), default=None)
    expected = Counter()
    for i, _, html in rows:
        data, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i, len(data), digest, "response" if i == first else "revisit", None if i == first else first] += 1
    found = warc.read_captures(keys, directory, folder).drop("url")
    assert Counter(tuple(r) for r in found.collect()) == expected


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0
    folder = fresh_dir(spark, "archive")
    directory = warc.write_archive(pages, folder)
    assert warc.read_captures(pages.selectExpr("url as key"), directory, folder).count() == 0
