"""Column expressions shared by the rules: blank tests and strict text parsers."""

from tidemark.functions.text import is_blank, not_blank, trim_white_space
from tidemark.functions.parse import (
    DATE_FORMAT,
    parse_date,
    parse_double,
    parse_int,
    parse_whole_decimal,
)

__all__ = [
    "DATE_FORMAT",
    "is_blank",
    "not_blank",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_whole_decimal",
    "trim_white_space",
]
