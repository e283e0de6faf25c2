"""The ingestion text rules written as DuckDB SQL expressions.

The reference SQL beside each query restates what the query returns in plain SQL over the
landing tables, as an independent check of the Spark plans. These helpers keep the shared
rules (strip set, number grammar, number value) in one place.
"""

from __future__ import annotations

# Space, tab, CR, LF, form feed and vertical tab, as a DuckDB string expression.
WS = "(' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11))"

# The number grammar for RE2 full-match (see omnicohort.functions.text.NUMBER_PATTERN).
NUMBER_RE2 = (
    r"(?i) *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?"
    r"|[+-]?inf(?:inity)?|nan) *"
)


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def rstrip(x: str) -> str:
    return f"rtrim({x}, {WS})"


def is_number(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{NUMBER_RE2}'), false)"


def number_value(x: str) -> str:
    v = f"TRY_CAST(trim({x}) AS DOUBLE)"
    return (
        f"(CASE WHEN {is_number(x)} THEN "
        f"CASE WHEN isnan({v}) THEN NULL WHEN {v} = 0 THEN 0.0 ELSE {v} END END)"
    )


def is_finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}))"


def unique_lines(table: str, name: str) -> str:
    return (
        f"{name} AS (SELECT file, line_no, line, min(received_at) AS received_at "
        f"FROM {table} GROUP BY file, line_no, line)"
    )
