# Every row, name, key and file below is made up for these tests.
import math

import pytest

from tidemark.functions import is_blank, parse_date, parse_double, parse_int, parse_whole_decimal


def _eval(spark, expr_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr_fn("s")).collect()]


def test_blank_trims_spaces_only(spark):
    values = [None, "", "   ", "\t", " ", " a "]
    assert _eval(spark, is_blank, values) == [True, True, True, False, False, False]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2024-02-29", True),
        ("2023-02-29", False),
        ("2026-02-30", False),
        ("2026-1-05", False),
        (" 2026-01-05", False),
        ("2026-01-05 ", False),
        ("2026-01-05 10:00", False),
        ("05-01-2026", False),
        ("2026/01/05", False),
        ("2026-01-05\n", False),
        ("yesterday", False),
    ],
)
def test_parse_date_is_strict(spark, text, ok):
    (value,) = _eval(spark, parse_date, [text])
    assert (value is not None) == ok


def test_parse_int_truncates_one_fraction(spark):
    values = ["2.5", "3.", "+2", "0.5", ".5", "1e2", "1,000", "two", "3000000000", " 7 ", "-4", "1.2.3", "\t2", "2\n"]
    assert _eval(spark, parse_int, values) == [2, 3, 2, 0, None, None, None, None, None, 7, -4, None, None, None]


def test_parse_double_grammar(spark):
    values = ["1e2", "NaN", "Infinity", "-Infinity", " 12.50 ", "\t3", ".5", "5.", "-0.0", "1,000", "$9.99", "12..5", "n/a", "12.5.0"]
    got = _eval(spark, parse_double, values)
    assert got[0] == 100.0 and math.isnan(got[1]) and got[2] == math.inf and got[3] == -math.inf
    assert got[4:9] == [12.5, 3.0, 0.5, 5.0, -0.0]
    assert got[9:] == [None] * 5


def test_whole_decimal_rounds_half_away_from_zero(spark):
    values = ["2.5", "-2.5", "1e2", "0.49", "NaN", "Infinity", "12345678901", " 27.69 "]
    got = [None if v is None else int(v) for v in _eval(spark, parse_whole_decimal, values)]
    assert got == [3, -3, 100, 0, None, None, None, 28]
