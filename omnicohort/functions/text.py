"""Column expressions for delimited text: stripping, splitting and number parsing.

Everything here returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation and never sends a row to a Python worker.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from the ends of a line: space, tab, CR, LF, form feed, vertical tab.
LINE_WHITESPACE = " \t\r\n\f\u000b"

# A number: optional surrounding spaces, then a signed decimal with optional exponent,
# a signed inf/infinity, or an unsigned nan; ASCII digits only, case-insensitive.
# \A and \z anchor the whole text (Java's $ would also match before a final line break).
NUMBER_PATTERN = (
    r"(?i)\A *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?"
    r"|[+-]?inf(?:inity)?|nan) *\z"
)

# A calendar day as YYYY-MM-DD in ASCII digits, from year 0001 on.
DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# One trailing "(digits)" group on a metabolite name, such as the "(2)" of "alanine(2)".
COUNT_SUFFIX_PATTERN = r"\([0-9]+\)\z"

# Java-regex forms of the three delimiters, for ``split``.
TAB = "\t"
COMMA = ","
PIPE = "[|]"


def strip_line(c: Column | str) -> Column:
    """Remove whitespace from both ends of a line (not from each field)."""
    return F.btrim(_col(c), F.lit(LINE_WHITESPACE))


def rstrip_line(c: Column | str) -> Column:
    """Remove whitespace from the right end only, as done for header lines."""
    return F.rtrim(_col(c), F.lit(LINE_WHITESPACE))


def split_keep_empty(c: Column | str, delimiter_regex: str) -> Column:
    """Split on a delimiter, keeping empty leading, inner and trailing pieces."""
    return F.split(_col(c), delimiter_regex, -1)


def is_number(c: Column | str) -> Column:
    """True when the text is a number by the ingestion grammar; NULL text gives false."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def number_value(c: Column | str) -> Column:
    """The double a number text reads as: nearest double, ``nan`` as NULL, ``-0`` as 0.

    Text that is not a number gives NULL as well; combine with ``is_number`` to tell
    the two NULLs apart.
    """
    return read_number(F.when(is_number(c), _col(c)))


def read_number(c: Column | str) -> Column:
    """``number_value`` of text that ``is_number`` accepted; it isn't matched again."""
    # Each step names its input once, as Spark would parse the text again for every mention.
    return F.nanvl(F.trim(_col(c)).try_cast("double"), F.lit(None).cast("double")) + F.lit(0.0)


def day_value(c: Column | str) -> Column:
    """The date that a ``YYYY-MM-DD`` text names; NULL for any other text and for impossible days."""
    return F.when(_col(c).rlike(DAY_PATTERN), _col(c).try_cast("date"))


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL value that is neither infinite nor NaN."""
    # Spark orders NaN above infinity.
    return F.coalesce(F.abs(_col(c)) < F.lit(float("inf")), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL, so that aggregates skip it."""
    return F.when(is_finite(c), _col(c))


def drop_count_suffix(c: Column | str) -> Column:
    """Remove one trailing ``(digits)`` group; nothing is trimmed."""
    return F.regexp_replace(_col(c), COUNT_SUFFIX_PATTERN, "")


def ascii_upper(c: Column | str) -> Column:
    """The text with ``a`` to ``z`` in upper case; letters beyond ASCII stay as they are."""
    return F.translate(_col(c), string.ascii_lowercase, string.ascii_uppercase)


def leading_zero_stem(c: Column | str) -> Column:
    """The text with its leading ASCII ``0`` characters removed."""
    return F.regexp_replace(_col(c), r"\A0+", "")


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
