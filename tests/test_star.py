# Every row, name and key below is made up for these tests.
import datetime as dt

from tidemark.operators import star
from tidemark.operators.skew import salted_equi_join


def _tables(spark):
    items = spark.createDataFrame(
        [(f"I{i}", f"O{i % 7}", "P1" if i % 2 else f"P{i % 3}", 2, 1.5, dt.date(2026, 1, 1)) for i in range(200)],
        "order_item_id string, order_id string, product_id string, quantity int, unit_price double, load_date date",
    )
    orders = spark.createDataFrame(
        [(f"O{i}", "C1" if i < 5 else "C2", "S1", dt.date(2026, 1, 1 + i), dt.date(2026, 1, 9)) for i in range(7)],
        "order_id string, customer_id string, store_id string, order_date date, load_date date",
    )
    products = spark.createDataFrame([("P0", "a", "x"), ("P1", "b", "y"), ("P2", "c", None)], "product_id string, product_name string, category string")
    customers = spark.createDataFrame([("C1", "n", None), ("C2", "m", None)], "customer_id string, customer_name string, region string")
    stores = spark.createDataFrame([("S1", "s", "r")], "store_id string, store_name string, region string")
    return items, orders, products, customers, stores


def test_salted_fact_equals_plain_fact(spark):
    tables = _tables(spark)
    plain = star.fact_sales(*tables)
    hot = {"product_id": {"P1": 4}, "order_id": {"O1": 3}, "customer_id": {"C1": 2}, "store_id": {"S1": 5}}
    salted = star.fact_sales(*tables, hot=hot)
    assert salted.columns == list(star.FACT_COLUMNS)
    assert sorted(map(str, salted.collect())) == sorted(map(str, plain.collect()))
    assert plain.count() == 200


def test_salted_left_join_keeps_unmatched_rows(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    right = spark.createDataFrame([("a", "x")], "k string, w string")
    out = salted_equi_join(left, right, "k", "left", {"a": 3}, left["v"])
    assert sorted(((r.k, r.v, r.w) for r in out.collect()), key=str) == sorted(
        [("a", 1, "x"), ("a", 2, "x"), ("b", 3, None), (None, 4, None)], key=str
    )
