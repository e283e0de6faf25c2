"""Column-level functions used by the loaders and queries."""

from omnicohort.functions.text import (
    COMMA,
    LINE_WHITESPACE,
    NUMBER_PATTERN,
    PIPE,
    TAB,
    ascii_upper,
    day_value,
    drop_count_suffix,
    finite_or_null,
    is_finite,
    is_number,
    leading_zero_stem,
    number_value,
    read_number,
    rstrip_line,
    split_keep_empty,
    strip_line,
    utc_day,
)

__all__ = [
    "COMMA",
    "LINE_WHITESPACE",
    "NUMBER_PATTERN",
    "PIPE",
    "TAB",
    "ascii_upper",
    "day_value",
    "drop_count_suffix",
    "finite_or_null",
    "is_finite",
    "is_number",
    "leading_zero_stem",
    "number_value",
    "read_number",
    "rstrip_line",
    "split_keep_empty",
    "strip_line",
    "utc_day",
]
