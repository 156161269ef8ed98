"""Valid rows found directly equal those of the full check, and the raw rows are read and moved once."""

# Every row, name and key below is made up for these tests.
from tests.helpers import raw_frame
from tidemark.operators.specs import ORDER_ITEMS
from tidemark.operators.validate import check, first_rows, split_valid, valid_rows
from tidemark.plans.loads import Loads
from tidemark.plans.versions import missed_item_corrections

FILE = "raw/order_items/load_date=2026-01-0{}/a.csv"


def _items(spark):
    return raw_frame(spark, "order_items", [
        ("I1", "O1", "P1", "1", "2.0", "2026-01-02", FILE.format(2), 2),
        ("I1", "O1", "P1", "3", "2.0", "2026-01-01", FILE.format(1), 9),  # arrived first
        ("I2", "O1", "P1", "x", "2.0", "2026-01-01", FILE.format(1), 2),  # invalid, still the first of its key
        ("I2", "O1", "P1", "1", "2.0", "2026-01-01", FILE.format(1), 3),
        ("I3", "O9", "P1", "1", "2.0", "2026-01-01", FILE.format(1), 4),
        ("I4", "O1", "P9", "1", "2.0", "2026-01-01", FILE.format(1), 5),
        ("I5", "O1", "P1", "1", "NaN", "2026-01-01", FILE.format(1), 6),
        ("I5", "O1", "P1", "1", "NaN", "2026-01-01", FILE.format(1), 6),  # an exact copy
        (" ", "O1", "P1", "1", "2.0", "2026-01-01", FILE.format(1), 7),
        (None, "O1", "P1", "1", "2.0", "2026-01-01", FILE.format(1), 8),
    ])


def test_valid_rows_equal_those_of_the_check(spark):
    parents = {
        "orders": raw_frame(spark, "orders", [("O1", "C", "S", "2026-01-01", None)]),
        "products": raw_frame(spark, "products", [("P1", "", "", "1")]),
    }
    full = split_valid(check(_items(spark), ORDER_ITEMS, parents), ORDER_ITEMS)
    for hot in ({}, {"order_id": {"O1": 3}}):
        found = valid_rows(_items(spark), ORDER_ITEMS, parents, hot)
        assert found.dtypes == full.dtypes
        assert sorted(map(str, found.collect())) == sorted(map(str, full.collect()))
    assert [r.order_item_id for r in full.orderBy("order_item_id").collect()] == ["I1", "I5"]


def test_first_rows_are_sorted_only_after_they_are_spread_by_key(spark, scratch, capsys):
    _items(spark).write.parquet(f"{scratch}/items")
    items = spark.read.parquet(f"{scratch}/items")
    first_rows(items, ORDER_ITEMS).explain()
    # Plans are printed from the last step to the first.
    after, _, before = capsys.readouterr().out.partition("Exchange hashpartitioning(order_item_id")
    assert "Sort [" in after and "Scan parquet" in before and "Sort [" not in before


def test_first_rows_of_hot_keys_are_the_same(spark):
    plain = first_rows(_items(spark), ORDER_ITEMS).collect()
    split = first_rows(_items(spark), ORDER_ITEMS, {"order_item_id": {"I1": 2, "I5": 2}}).collect()
    assert len(plain) == 5
    assert sorted(map(str, split)) == sorted(map(str, plain))


def _scans(frame, capsys, table):
    capsys.readouterr()
    frame.explain("extended")
    return capsys.readouterr().out.split("== Physical Plan ==")[1].count(f"{table}.parquet")


def test_fact_reads_items_and_orders_once(spark, data_dir, capsys):
    fact = Loads(spark, f"{data_dir}/sf0.001").fact
    assert _scans(fact, capsys, "raw_order_items") == 1
    assert _scans(fact, capsys, "raw_orders") == 1


def test_corrections_need_no_second_pass_over_items(spark, data_dir, capsys):
    assert _scans(missed_item_corrections(spark, f"{data_dir}/sf0.001"), capsys, "raw_order_items") == 0
