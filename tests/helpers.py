"""Comparison helpers for tests: rows as multisets with float tolerance, DuckDB views."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable

import duckdb

LANDING_TABLES = (
    "subject_lines",
    "transcriptome_lines",
    "proteome_lines",
    "metabolome_lines",
    "annotation_lines",
    "visit_log_lines",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row: tuple) -> str:
    # Sort key that ignores float noise: floats rounded to 6 significant digits.
    parts = []
    for v in row:
        if isinstance(v, float) and math.isfinite(v):
            parts.append(f"{v:.5e}")
        else:
            parts.append(repr(v))
    return "|".join(parts)


def rows(values: Iterable) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in values]


def assert_same_rows(actual: Iterable, expected: Iterable, ordered: bool = False) -> None:
    a, b = rows(actual), rows(expected)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        assert _close(x, y), f"rows differ: {x} != {y}"
