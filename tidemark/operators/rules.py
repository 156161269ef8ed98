"""Declarative row rules.

A :class:`Rule` names a failure condition and the exact ``error_reason`` text it
gives. Rules are data: the validator turns them into Column expressions over
helper columns it prepares (parsed values, duplicate and reference markers).
Each rule's predicate stands on its own, so it can be counted by itself as well
as used in first-failure order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import is_blank, not_blank

HELPER_PREFIX = "__tm_"

BLANK = "blank"
DATE = "date"
INT = "int"
DOUBLE = "double"
POSITIVE = "positive"
UNIQUE = "unique"
REFERENCE = "reference"

PARSE_KINDS = (DATE, INT, DOUBLE)
ROW_LOCAL_KINDS = (BLANK, DATE, INT, DOUBLE, POSITIVE)


def parsed_col(column: str) -> str:
    """Name of the helper column holding the parsed value of ``column``."""
    return f"{HELPER_PREFIX}parsed_{column}"


def duplicate_col(column: str) -> str:
    """Name of the helper column marking rows after the first for key ``column``."""
    return f"{HELPER_PREFIX}dup_{column}"


def reference_col(column: str) -> str:
    """Name of the helper column that is TRUE when ``column`` matched a parent key."""
    return f"{HELPER_PREFIX}ref_{column}"


@dataclass(frozen=True)
class Rule:
    """One row check: ``kind`` applied to ``column``, failing with ``reason``."""

    kind: str
    column: str
    reason: str
    parent: str | None = None
    parent_key: str | None = None

    @property
    def row_local(self) -> bool:
        return self.kind in ROW_LOCAL_KINDS

    def fails(self) -> Column:
        """Boolean, never NULL: TRUE when the row fails this rule by itself."""
        c = F.col(self.column)
        if self.kind == BLANK:
            return is_blank(c)
        if self.kind in PARSE_KINDS:
            return not_blank(c) & F.col(parsed_col(self.column)).isNull()
        if self.kind == POSITIVE:
            return F.coalesce(F.col(parsed_col(self.column)) <= F.lit(0), F.lit(False))
        if self.kind == UNIQUE:
            return F.coalesce(F.col(duplicate_col(self.column)), F.lit(False))
        if self.kind == REFERENCE:
            return not_blank(c) & F.col(reference_col(self.column)).isNull()
        raise ValueError(f"unknown rule kind {self.kind!r}")


def not_blank_rule(column: str, reason: str | None = None) -> Rule:
    """Rejects NULL, empty and all-space values."""
    return Rule(BLANK, column, reason or f"{column} is null or blank")


def date_rule(column: str, reason: str) -> Rule:
    """Rejects non-blank text that is not a real ``yyyy-MM-dd`` date."""
    return Rule(DATE, column, reason)


def int_rule(column: str, reason: str) -> Rule:
    """Rejects non-blank text that is not a 32-bit integer (one trailing fraction dropped)."""
    return Rule(INT, column, reason)


def double_rule(column: str, reason: str) -> Rule:
    """Rejects non-blank text that is not a number; NaN and Infinity parse and pass."""
    return Rule(DOUBLE, column, reason)


def positive_rule(column: str, reason: str) -> Rule:
    """Rejects a parsed value that is zero (also -0.0) or negative; NaN is not <= 0."""
    return Rule(POSITIVE, column, reason)


def unique_rule(column: str, reason: str) -> Rule:
    """Rejects every row after the first in arrival order for a non-blank key.

    Rows rejected by other rules still take part in the ranking, so a key whose
    first row is invalid loses its later rows too.
    """
    return Rule(UNIQUE, column, reason)


def reference_rule(column: str, parent: str, parent_key: str, reason: str) -> Rule:
    """Rejects a non-blank value that equals no non-blank key of the raw parent."""
    return Rule(REFERENCE, column, reason, parent=parent, parent_key=parent_key)
