"""Blank detection and trimming.

A value is blank when it is NULL or empty after removing leading and trailing
U+0020 spaces. Tabs, no-break spaces and other white space are kept, so a value
made only of them is not blank. Spark's ``trim`` removes exactly U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trimmed of white space": the control and space
# characters up to U+0020, the set a Java-style trim removes.
_WHITE_SPACE_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-space text; never NULL itself."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def not_blank(c: Column | str) -> Column:
    """Negation of :func:`is_blank`; never NULL."""
    return ~is_blank(c)


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), _WHITE_SPACE_EDGES, "")
