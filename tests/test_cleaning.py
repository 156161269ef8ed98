# Every row, name and key below is made up for these tests.
from tests.helpers import raw_frame
from tidemark.operators.specs import DATASET_ORDER, SPECS
from tidemark.plans.cleaning import CleanedLoads, _judged_twice, clean, judged_before_and_after, revalidated_cleaned_rows
from tidemark.plans.loads import Loads

ROWS = {
    "customers": [("C1", "Ann", "X", "Y", "2026-01-01"), ("c1 ", "Ann", "X", "Y", "2026-01-01"), ("C2", "\t", "X", "Y", " 2026-01-01\r")],
    "products": [("P1", "Pen", "Office", "2.50"), ("\t", "Ink", "Office", "1.00")],
    "stores": [("S1", "Main", "X", "Y", "East")],
    "orders": [("O1", " c1", "S1", "2026-01-01", "NEW"), ("O2", "C1", "S1", "2026-01-01\n", "NEW"), ("O3", "C9", "S1", "2026-01-01", None)],
    "order_items": [("I1", "o1", "P1", "2", "2.50"), ("I2", "O1", "P1", "2", "2.50")],
}


def test_rows_recover_and_get_worse(spark, scratch):
    for dataset in DATASET_ORDER:
        raw_frame(spark, dataset, ROWS[dataset]).write.parquet(f"{scratch}/raw_{dataset}.parquet")
    found = {(r.dataset, r.line_no): (r.reason_before, r.reason_after) for r in revalidated_cleaned_rows(spark, scratch).collect()}
    assert found == {
        ("customers", 3): (None, "duplicate customer_id"),
        ("customers", 4): ("signup_date format invalid, expected yyyy-MM-dd", "customer_name is null or blank"),
        ("products", 3): (None, "product_id is null"),
        ("orders", 2): ("invalid customer_id foreign key", None),
        ("orders", 3): ("order_date format invalid, expected yyyy-MM-dd", None),
        ("order_items", 2): ("invalid order_id foreign key", None),
    }


def test_cleaning_twice_is_cleaning_once(spark, data_dir):
    for dataset in DATASET_ORDER:
        once = clean(spark.read.parquet(f"{data_dir}/odd/raw_{dataset}.parquet"), dataset)
        assert once.exceptAll(clean(once, dataset)).isEmpty()


def _both_ways(spark, root, dataset):
    loads, cleaned = Loads(spark, root), CleanedLoads(spark, root)
    parents = {p: loads.raw(p) for p in SPECS[dataset].parents}
    return judged_before_and_after(loads.raw(dataset), SPECS[dataset], parents, {}), _judged_twice(loads, cleaned, dataset)


def test_one_pass_equals_two_full_checks(spark, scratch):
    rows = {
        **ROWS,
        "customers": [(k, "Ann", "X", "Y", "2026-01-01") for k in ("\t", "\t", " ", None, "c1", "C1", "c1", "C2 ")],
        "orders": [(f"O{i}", k, "S1", "2026-01-01", None) for i, k in enumerate(["\t", "\n", " ", None, "c1", "C1", " C1", "C2", "c2", "C2 "])],
    }
    for dataset in DATASET_ORDER:
        raw_frame(spark, dataset, rows[dataset]).write.parquet(f"{scratch}/raw_{dataset}.parquet")
    for dataset in DATASET_ORDER:
        once, twice = _both_ways(spark, scratch, dataset)
        assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_rows_are_read_once_for_both_validations(spark, scratch, capsys):
    for dataset in DATASET_ORDER:
        raw_frame(spark, dataset, ROWS[dataset]).write.parquet(f"{scratch}/raw_{dataset}.parquet")
    capsys.readouterr()
    revalidated_cleaned_rows(spark, scratch).explain("extended")
    assert capsys.readouterr().out.split("== Physical Plan ==")[1].count("raw_order_items.parquet") == 1
