"""Daily forecasts of many short series at once, each by the method that did best on its own past.

A series is one array with a value per calendar day, so its length is the number
of days, however many sales there were. Every method is an average of earlier
values: of the same weekday, or of all days, over some weeks. To forecast four
weeks, each method first forecasts the four weeks before them from what was
known then, and the one with the smallest error is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: Weeks of history that a method looks at: for averages of one weekday, and of all days.
#: Of methods that did equally well, the first is used, so the longest histories come first.
WEEKDAY_WEEKS = (26, 12, 4, 1)
ALL_DAY_WEEKS = (12, 4)


def daily_series(daily: DataFrame, key: str, day: str, value: str, first: dt.date, last: dt.date) -> DataFrame:
    """(key, series): for each key, NULL included, its value on every day from ``first`` to ``last``, 0 where it has none."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias(day)
    zeros = daily.select(key).distinct().select(key, days, F.lit(0.0).alias(value))
    filled = daily.select(key, day, value).union(zeros).where(F.col(day).isNotNull())
    filled = filled.groupBy(key, day).agg(F.sum(value).alias(value))
    ordered = F.sort_array(F.collect_list(F.struct(day, value)))
    return filled.groupBy(key).agg(ordered.alias("days")).select(key, F.col(f"days.{value}").alias("series"))


def _mean(values: Column) -> Column:
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), F.size(values))


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _guesses() -> Column:
    """What each method says about day ``day`` of ``series`` from its first ``known`` days; 0 without history."""
    back = 7 * F.ceil((F.col("day") - F.col("known") + 1) / 7)
    weekday = F.transform(
        F.sequence(F.lit(0), F.lit(max(WEEKDAY_WEEKS) - 1)),
        lambda week: F.get("series", (F.col("day") - back - 7 * week).cast("int")),
    )
    weekday = F.filter(weekday, lambda v: v.isNotNull())
    histories = [F.slice(weekday, 1, weeks) for weeks in WEEKDAY_WEEKS]
    for weeks in ALL_DAY_WEEKS:
        begin = F.greatest(F.col("known") - 7 * weeks, F.lit(0))
        histories.append(F.slice("series", (begin + 1).cast("int"), F.greatest(F.col("known") - begin, F.lit(0)).cast("int")))
    methods = [average(history) for history in histories for average in (_median, _mean)]
    return F.array(*[F.greatest(F.coalesce(guess, F.lit(0.0)), F.lit(0.0)) for guess in methods])


def forecast(series: DataFrame, key: str, last: dt.date) -> DataFrame:
    """(key, date, actual, predicted) for the last ``HORIZON`` days of each series and as many after ``last``.

    ``series`` has one row per key, as from :func:`daily_series`. Predictions of
    past days are learned only from the days before all of them. They are never
    negative; ``actual`` is NULL after ``last``.
    """
    n = F.size("series")
    # Block 0 only serves to choose the method of block 1, which chooses that of block 2.
    blocks = series.select(key, "series", F.posexplode(F.array(n - 2 * HORIZON, n - HORIZON, n)).alias("block", "known"))
    days = blocks.select("*", F.explode(F.sequence(F.col("known"), F.col("known") + HORIZON - 1)).alias("day"))
    actual = F.when(F.col("day") >= 0, F.get("series", F.col("day"))).alias("actual")
    date = F.date_add(F.lit(last), F.col("day") - n + 1).alias("date")
    guessed = days.select(key, "block", date, actual, _guesses().alias("guesses"))
    row = F.struct("date", "actual", "guesses")
    whole = guessed.groupBy(key).agg(*[F.collect_list(F.when(F.col("block") == b, row)).alias(f"block{b}") for b in range(3)])

    def error(block: str, method: int) -> Column:
        off = F.transform(block, lambda r: F.coalesce(F.abs(r["guesses"][method] - r["actual"]), F.lit(0.0)))
        return F.aggregate(off, F.lit(0.0), lambda total, e: total + e)

    def best(block: str) -> Column:
        """Place of the method with the smallest error over ``block``; the first of equals."""
        methods = range(2 * (len(WEEKDAY_WEEKS) + len(ALL_DAY_WEEKS)))
        return F.array_min(F.array(*[F.struct(error(block, m).alias("error"), F.lit(m).alias("method")) for m in methods]))["method"]

    chosen = whole.select(key, "block1", "block2", best("block0").alias("method1"), best("block1").alias("method2"))
    parts = [chosen.select(key, F.explode(f"block{b}").alias("r"), F.col(f"method{b}").alias("method")) for b in (1, 2)]
    return parts[0].union(parts[1]).select(key, "r.date", "r.actual", F.get("r.guesses", F.col("method")).alias("predicted"))
