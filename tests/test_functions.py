"""Column functions: number grammar and values, stripping, name suffixes, UTC days."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from omnicohort.functions import (
    drop_count_suffix,
    is_number,
    leading_zero_stem,
    number_value,
    rstrip_line,
    strip_line,
    utc_day,
)

NUMBERS = {
    "12.53": 12.53, "1.235e+04": 12350.0, " 3.5": 3.5, "3.5 ": 3.5, "1e3": 1000.0,
    "-0": 0.0, "0": 0.0, "1.": 1.0, ".5": 0.5, "+7": 7.0, "inf": math.inf, "-inf": -math.inf,
    "+Infinity": math.inf, "INF": math.inf, "NaN": None, "nan": None, "1e400": math.inf,
}
NOT_NUMBERS = ["NA", "", "1d", "1f", "0x1p3", "1_000", "1.2.3", "#N/A", "n.d.", "<LOD", "-nan",
               "+nan", "４２", "٤٢", "4 5", "e3", ".", "-", "\t3"]


@pytest.mark.parametrize("token,expected", sorted(NUMBERS.items()))
def test_numbers_parse_to_nearest_double(spark, token, expected):
    row = spark.createDataFrame([(token,)], "t string").select(
        is_number("t").alias("ok"), number_value("t").alias("v")
    ).first()
    assert row.ok is True
    if expected is None:
        assert row.v is None
    else:
        assert row.v == expected
        assert math.copysign(1.0, row.v) == math.copysign(1.0, expected)


def test_non_numbers_are_rejected(spark):
    df = spark.createDataFrame([(t,) for t in NOT_NUMBERS] + [(None,)], "t string")
    rows = df.select("t", is_number("t").alias("ok"), number_value("t").alias("v")).collect()
    assert [r.t for r in rows if r.ok] == []
    assert all(r.v is None for r in rows)


def test_strip_sets(spark):
    df = spark.createDataFrame([(" \ta\tb \r\n\x0b\x0c",)], "l string")
    row = df.select(strip_line("l").alias("s"), rstrip_line("l").alias("r")).first()
    assert row.s == "a\tb"
    assert row.r == " \ta\tb"


@pytest.mark.parametrize(
    "name,expected",
    [("a(1)(2)", "a(1)"), ("x (1)", "x "), ("PC(16:0)", "PC(16:0)"), ("alanine(12)", "alanine"),
     ("(3)", ""), ("b(1)c", "b(1)c"), ("", "")],
)
def test_count_suffix(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(drop_count_suffix("n").alias("x")).first().x == expected


def test_leading_zero_stem(spark):
    df = spark.createDataFrame([("01004",), ("000",), ("1004",), ("0a0",)], "v string")
    assert [r.x for r in df.select(leading_zero_stem("v").alias("x")).collect()] == [
        "1004", "", "1004", "a0"]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        day = df.select(utc_day("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == dt.date(2026, 3, 1)
    assert df.select(F.lit(1)).count() == 1


def _reference_number(token: str):
    """The grammar written with Python's re, and the value Python's float gives."""
    import re

    grammar = re.compile(
        r" *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
        r"|[+-]?(?:[iI][nN][fF](?:[iI][nN][iI][tT][yY])?)|[nN][aA][nN]) *",
        re.ASCII,
    )
    if not grammar.fullmatch(token):
        return False, None
    value = float(token.strip(" "))
    if math.isnan(value):
        return True, None
    return True, 0.0 if value == 0 else value


def test_random_tokens_follow_the_grammar(spark):
    import random

    rng = random.Random(3)
    alphabet = list("0123456789") * 3 + list(".eE+- infaINFAty") + ["nan", "inf", "infinity", "1d", "_"]
    tokens = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(4000)}
    df = spark.createDataFrame([(t,) for t in sorted(tokens)], "t string")
    rows = df.select("t", is_number("t").alias("ok"), number_value("t").alias("v")).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        ok, value = _reference_number(r.t)
        assert r.ok == ok, r.t
        if value is None:
            assert r.v is None, r.t
        else:
            assert r.v == value, r.t
