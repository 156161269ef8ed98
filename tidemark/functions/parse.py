"""Strict text parsers for dates and numbers.

Each parser returns NULL for text outside its grammar, so a rule can say
"non-blank and unparsed" without relying on the session's ANSI setting.
Patterns are anchored with ``\\A``/``\\z`` because ``$`` in Java regular
expressions also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import _col, trim_white_space

DATE_FORMAT = "yyyy-MM-dd"

# Four-digit year, two-digit month and day joined by hyphens, nothing else.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Optional sign and decimal digits; the range check is left to the cast.
INT_TEXT = r"\A[+-]?[0-9]+\z"

# One trailing '.' with any digits after it, removed before the integer check
# so that '2.5' reads as 2 and '3.' as 3.
TRAILING_FRACTION = r"\.[0-9]*\z"

# Decimal number with optional sign, fraction and exponent, or the words
# NaN and Infinity (signed or not).
DOUBLE_TEXT = (
    r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|NaN|[+-]?Infinity)\z"
)


def parse_date(c: Column | str) -> Column:
    """Date of exact ``yyyy-MM-dd`` text naming a real Gregorian date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, DATE_FORMAT))


def parse_int(c: Column | str) -> Column:
    """32-bit integer of space-trimmed text with one trailing fraction dropped, else NULL.

    '2.5' gives 2, '3.' gives 3, '+2' gives 2 and '0.5' gives 0, while '.5',
    '1e2', '1,000' and '3000000000' give NULL.
    """
    whole = F.regexp_replace(F.trim(_col(c)), TRAILING_FRACTION, "")
    return F.when(whole.rlike(INT_TEXT), whole.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Double of white-space-trimmed decimal, exponent, NaN or Infinity text, else NULL.

    NaN and Infinity parse, so a positivity rule lets them through.
    """
    t = trim_white_space(c)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def parse_whole_decimal(c: Column | str, precision: int = 10) -> Column:
    """Number text rounded half away from zero to ``decimal(precision, 0)``.

    NULL for NaN, Infinity, text outside the number grammar, or a value that
    needs more than ``precision`` digits.
    """
    t = trim_white_space(c)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast(f"decimal({precision},0)"))
