"""Forecasts: exact on regular series, and no worse than repeating the last known week on the sales tables."""

import datetime as dt

import pytest

from tests.helpers import duck
from tidemark.operators.forecast import HORIZON, daily_series, forecast
from tidemark.plans.oracle import ORACLE_SQL
from tidemark.plans.sales import forecast_category_sales

LAST = dt.date(2026, 6, 28)


def _forecast(spark, values):
    """``values`` maps a category to its sales by days before ``LAST``."""
    rows = [(c, LAST - dt.timedelta(d), float(v)) for c, days in values.items() for d, v in days.items()]
    daily = spark.createDataFrame(rows, "category string, order_date date, sales double")
    series = daily_series(daily, "category", "order_date", "sales", min(r[1] for r in rows), LAST)
    found = {}
    for r in forecast(series, "category", LAST).collect():
        assert (r.category, r.date) not in found
        found[r.category, r.date] = (r.actual, r.predicted)
    return found


def test_weekly_pattern_is_continued(spark):
    found = _forecast(spark, {"a": {d: d % 7 * 10 for d in range(150)}, None: {0: 5}})
    assert len(found) == 2 * 2 * HORIZON
    for ahead in range(-HORIZON + 1, HORIZON + 1):
        day, pattern = LAST + dt.timedelta(ahead), -ahead % 7 * 10
        assert found["a", day] == (pattern if ahead <= 0 else None, pattern)
        assert found[None, day] == ((5 if ahead == 0 else 0) if ahead <= 0 else None, 0)


def test_past_predictions_ignore_the_days_they_predict(spark):
    before = {d: 100 + d % 5 for d in range(HORIZON, 120)}
    a = _forecast(spark, {"a": {0: 1, **before}})
    b = _forecast(spark, {"a": {**{d: 9000 + d for d in range(HORIZON)}, **before}})
    past = [LAST - dt.timedelta(d) for d in range(HORIZON)]
    assert [a["a", d][1] for d in past] == [b["a", d][1] for d in past]
    assert a["a", LAST + dt.timedelta(1)] != b["a", LAST + dt.timedelta(1)]


def test_short_history(spark):
    found = _forecast(spark, {"a": {0: 7, 1: 7, 2: 7}})
    assert len(found) == 2 * HORIZON
    assert all(p == 0 for (_, day), (_, p) in found.items() if day <= LAST)
    assert found["a", LAST + dt.timedelta(28)][1] >= 0


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_no_worse_than_repeating_the_last_known_week(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    got = forecast_category_sales(spark, root).toPandas()
    sales = duck(root).execute(
        f"SELECT category, order_date, sum(sales_amount) FILTER (isfinite(sales_amount)) FROM ({ORACLE_SQL['fact_sales']}) GROUP BY ALL"
    ).fetchall()
    daily = {(c, d): v or 0.0 for c, d, v in sales}
    last, categories = max(d for _, d in daily), {c for c, _ in daily}
    rows = {(c if isinstance(c, str) else None, d): (a, p) for c, d, a, p in got.itertuples(index=False)}
    days = [last + dt.timedelta(d) for d in range(-27, 29)]
    assert len(got) == len(rows) and set(rows) == {(c, d) for c in categories for d in days}
    error = naive = 0.0
    for (c, d), (actual, predicted) in rows.items():
        assert 0 <= predicted < float("inf")
        if d > last:
            assert actual != actual
            continue
        assert actual == pytest.approx(daily.get((c, d), 0.0))
        week_before = d - dt.timedelta(7 * (((d - last).days + 27) // 7 + 1))
        error += abs(predicted - actual)
        naive += abs(daily.get((c, week_before), 0.0) - actual)
    assert error <= naive
    print(tables, error / naive)
