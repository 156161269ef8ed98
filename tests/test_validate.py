# Every row, name, key and file below is made up for these tests.
import random
import re

import pytest

from tests.helpers import raw_frame
from tidemark.operators.specs import CUSTOMERS, ORDER_ITEMS, ORDERS
from tidemark.operators.validate import REASON, check, parent_keys, split_rejected, split_valid


def reasons(df):
    return {(r["source_file"], r["line_no"]): r[REASON] for r in df.select("source_file", "line_no", REASON).collect()}


def by_line(df):
    return [r[REASON] for r in df.orderBy("line_no").select(REASON).collect()]


def test_first_failure_only(spark):
    rows = [("C1", "  ", "X", "Y", "not-a-date")]
    out = check(raw_frame(spark, "customers", rows), CUSTOMERS)
    assert by_line(out) == ["customer_name is null or blank"]


def test_invalid_first_row_makes_later_good_row_a_duplicate(spark):
    rows = [("C1", "Ann", "X", "Y", "31-01-2026"), ("C1", "Ann", "X", "Y", "2026-01-31")]
    out = check(raw_frame(spark, "customers", rows), CUSTOMERS)
    assert by_line(out) == ["signup_date format invalid, expected yyyy-MM-dd", "duplicate customer_id"]


def test_blank_keys_are_never_duplicates(spark):
    rows = [(None, "Ann", "X", "Y", "2026-01-01"), ("  ", "Bo", "X", "Y", "2026-01-01"), ("\t", "Cy", "X", "Y", "2026-01-01")]
    out = check(raw_frame(spark, "customers", rows), CUSTOMERS)
    assert by_line(out) == ["customer_id is null or blank", "customer_id is null or blank", None]


def test_keys_compare_exactly(spark):
    rows = [("C1", "a", "", "", "2026-01-01"), ("c1", "b", "", "", "2026-01-01"), (" C1", "c", "", "", "2026-01-01"), ("C1", "d", "", "", "2026-01-01")]
    out = check(raw_frame(spark, "customers", rows), CUSTOMERS)
    assert by_line(out) == [None, None, None, "duplicate customer_id"]


def test_older_load_wins_regardless_of_file_size_or_scan_order(spark):
    rows = [
        ("C1", "new", "", "", "2026-01-01", "2026-02-01", "raw/customers/load_date=2026-02-01/a.csv", 2),
        ("C1", "old", "", "", "2026-01-01", "2026-01-01", "raw/customers/load_date=2026-01-01/z.csv", 9),
    ]
    out = check(raw_frame(spark, "customers", rows).repartition(2), CUSTOMERS)
    got = {r["customer_name"]: r[REASON] for r in out.collect()}
    assert got == {"old": None, "new": "duplicate customer_id"}


def test_exact_copies_keep_one(spark):
    row = ("C1", "Ann", "", "", "2026-01-01", "2026-01-01", "raw/customers/load_date=2026-01-01/f.csv", 2)
    out = check(raw_frame(spark, "customers", [row, row, row]), CUSTOMERS)
    from collections import Counter

    assert Counter(by_line(out)) == Counter({"duplicate customer_id": 2, None: 1})


def test_parents_are_raw_and_repeated_parent_keys_do_not_multiply(spark):
    customers = raw_frame(spark, "customers", [("C1", "", "", "", ""), ("C1", "x", "", "", "bad"), ("C2", "y", "", "", "2026-01-01")])
    stores = raw_frame(spark, "stores", [("S1", "s", "", "", "r")])
    orders = raw_frame(spark, "orders", [
        ("O1", "C1", "S1", "2026-01-01", None),
        ("O2", "C3", "S1", "2026-01-01", "x"),
        ("O3", "C2", " S1", "2026-01-01", None),
        ("O4", "c2", "S1", "2026-01-01", None),
    ])
    out = check(orders, ORDERS, {"customers": customers, "stores": stores})
    assert out.count() == 4
    assert by_line(out) == [None, "invalid customer_id foreign key", "invalid store_id foreign key", "invalid customer_id foreign key"]


def test_item_number_rules(spark):
    orders = raw_frame(spark, "orders", [("O1", "C1", "S1", "2026-01-01", None)])
    products = raw_frame(spark, "products", [("P1", "p", "c", "1")])
    items = raw_frame(spark, "order_items", [
        ("I1", "O1", "P1", "2.5", "1.00"),
        ("I2", "O1", "P1", "0.5", "1.00"),
        ("I3", "O1", "P1", "1e2", "1.00"),
        ("I4", "O1", "P1", "3000000000", "1.00"),
        ("I5", "O1", "P1", "1", "1e2"),
        ("I6", "O1", "P1", "1", "NaN"),
        ("I7", "O1", "P1", "1", "1,000"),
        ("I8", "O1", "P1", "1", "-0.0"),
        ("I9", "O1", "P1", ".5", "1"),
    ])
    out = check(items, ORDER_ITEMS, {"orders": orders, "products": products})
    assert by_line(out) == [
        None,
        "quantity must be greater than 0",
        "invalid quantity data type",
        "invalid quantity data type",
        None,
        None,
        "invalid unit_price data type",
        "unit_price must be greater than 0",
        "invalid quantity data type",
    ]
    staged = {r["order_item_id"]: (r["quantity"], r["unit_price"]) for r in split_valid(out, ORDER_ITEMS).collect()}
    assert staged["I1"] == (2, 1.0) and staged["I5"] == (1, 100.0)
    assert set(split_valid(out, ORDER_ITEMS).columns) == {"order_item_id", "order_id", "product_id", "quantity", "unit_price", "load_date", "source_file", "line_no"}


def test_split_covers_every_row_once(spark):
    rows = [("C1", "a", "", "", "2026-01-01"), ("C1", "b", "", "", "2026-01-01"), (None, "c", "", "", "x")]
    out = check(raw_frame(spark, "customers", rows), CUSTOMERS)
    valid, rejected = split_valid(out, CUSTOMERS), split_rejected(out)
    assert valid.count() + rejected.count() == 3
    assert dict(valid.dtypes)["signup_date"] == "date"
    assert dict(rejected.dtypes)["signup_date"] == "string"
    assert rejected.columns[-1] == REASON


def test_parent_keys_are_distinct_and_exact(spark):
    customers = raw_frame(spark, "customers", [("C1", "", "", "", ""), ("C1", "", "", "", ""), (" C1", "", "", "", ""), ("  ", "", "", "", ""), (None, "", "", "", "")])
    assert sorted(r[0] for r in parent_keys(customers, "customer_id").collect()) == [" C1", "C1"]


# Brute force: the item rules restated in plain Python over a small random table.
def _blank(v):
    return v is None or v.strip(" ") == ""


def _int(v):
    w = re.sub(r"\.[0-9]*\Z", "", v.strip(" "))
    if re.fullmatch(r"[+-]?[0-9]+", w):
        n = int(w)
        return n if -(2**31) <= n < 2**31 else None
    return None


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity"


def _double(v):
    t = v.strip("".join(chr(i) for i in range(33)))
    return float(t) if re.fullmatch(_NUMBER, t) else None


def brute_force_items(items, order_keys, product_keys):
    first = {}
    for r in sorted(items, key=lambda r: (r[5], r[6], r[7])):
        if not _blank(r[0]):
            first.setdefault(r[0], (r[5], r[6], r[7]))
    out = {}
    for r in items:
        iid, oid, pid, q, p = r[:5]
        reason = None
        for c, name in zip(r[:5], ["order_item_id", "order_id", "product_id", "quantity", "unit_price"]):
            if reason is None and _blank(c):
                reason = f"{name} is null or blank"
        if reason is None and _int(q) is None:
            reason = "invalid quantity data type"
        if reason is None and _int(q) <= 0:
            reason = "quantity must be greater than 0"
        if reason is None and _double(p) is None:
            reason = "invalid unit_price data type"
        if reason is None and _double(p) <= 0:
            reason = "unit_price must be greater than 0"
        if reason is None and first[iid] != (r[5], r[6], r[7]):
            reason = "duplicate order_item_id"
        if reason is None and oid not in order_keys:
            reason = "invalid order_id foreign key"
        if reason is None and pid not in product_keys:
            reason = "invalid product_id foreign key"
        out[(r[6], r[7])] = reason
    return out


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 3), (3, 7)])
def test_items_match_brute_force(spark, seed, partitions):
    import datetime as dt

    rnd = random.Random(seed)
    keys = ["I1", "I2", "I3", "i1", " I1", "", "  ", None, "\t"]
    refs = ["O1", "O2", "o1", " O1", "X", "", None]
    prods = ["P1", "P2", "p1", "Z", None]
    qty = ["1", "2.5", "0", "-1", ".5", "1e2", "3000000000", "+2", " 3 ", "two", "", None]
    price = ["1.00", "0", "-0.0", "NaN", "Infinity", "-Infinity", "$9", "1,000.00", " 2.50", "1e2", "", None]
    items = []
    for n in range(300):
        day = dt.date(2026, 1, 1 + rnd.randrange(5))
        items.append((rnd.choice(keys), rnd.choice(refs), rnd.choice(prods), rnd.choice(qty), rnd.choice(price),
                      day, f"raw/order_items/load_date={day}/f{rnd.randrange(3)}.csv", n + 2))
    orders = raw_frame(spark, "orders", [("O1", "C", "S", "2026-01-01", None), ("O1", "C", "S", "x", None), ("O2", None, None, None, None), ("  ", "", "", "", "")])
    products = raw_frame(spark, "products", [("P1", "", "", ""), ("P2", "", "", "")])
    schema = "order_item_id string, order_id string, product_id string, quantity string, unit_price string, load_date date, source_file string, line_no bigint"
    df = spark.createDataFrame(items, schema).repartition(partitions)
    out = check(df, ORDER_ITEMS, {"orders": orders, "products": products})
    assert reasons(out) == brute_force_items(items, {"O1", "O2"}, {"P1", "P2"})


def test_hot_keys_are_salted_without_changing_results(spark):
    from tidemark.operators.skew import hot_keys

    rnd = random.Random(11)
    items = []
    for n in range(3000):
        key = "I-HOT" if n % 3 == 0 else f"I{rnd.randrange(500)}"
        product = "P1" if n % 2 == 0 else rnd.choice(["P2", "P9"])
        items.append((key, "O1", product, "1", "1.0", __import__("datetime").date(2026, 1, 1 + n % 4), "f.csv", n + 2))
    schema = "order_item_id string, order_id string, product_id string, quantity string, unit_price string, load_date date, source_file string, line_no bigint"
    df = spark.createDataFrame(items, schema).repartition(4)
    orders = raw_frame(spark, "orders", [("O1", "C", "S", "2026-01-01", None)])
    products = raw_frame(spark, "products", [("P1", "", "", "1"), ("P2", "", "", "1")])
    parents = {"orders": orders, "products": products}
    assert set(hot_keys(df, "order_item_id", rows_per_task=200)) == {"I-HOT"}
    assert "P1" in hot_keys(df, "product_id", rows_per_task=200)
    salted = check(df, ORDER_ITEMS, parents, rows_per_task=200)
    plain = check(df, ORDER_ITEMS, parents, rows_per_task=None)
    assert reasons(salted) == reasons(plain)
    assert "__tm_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
