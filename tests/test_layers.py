# Every row, name, key and file below is made up for these tests.
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_frame
from tidemark.sources.layers import (
    declare_staging_table,
    materialize,
    read_layer,
    register_loads,
    write_layer,
)


def test_rerun_replaces_only_its_date_and_keeps_empty_output(spark, scratch):
    rows = raw_frame(spark, "customers", [("C1", "a", "", "", "2026-01-01"), ("C2", "b", "", "", "2026-01-01")])
    write_layer(rows, scratch, "rejected", "customers", "2026-01-01")
    write_layer(rows, scratch, "rejected", "customers", "2026-01-02")
    write_layer(rows.where(F.lit(False)), scratch, "rejected", "customers", "2026-01-02")
    again = read_layer(spark, scratch, "rejected", "customers", "2026-01-02", rows.schema)
    assert again.count() == 0
    assert read_layer(spark, scratch, "rejected", "customers", "2026-01-01").count() == 2
    kept = read_layer(spark, scratch, "rejected", "customers", "2026-01-01").collect()
    assert {r["load_date"].isoformat() for r in kept} == {"2026-01-01"}


def test_materialize_honours_save_mode(spark, scratch):
    df = spark.createDataFrame([("S1", "n", "r")], "store_id string, store_name string, region string")
    loc = os.path.join(scratch, "dim_stores_t")
    materialize(df, "dim_stores_t", loc, "replace")
    materialize(df, "dim_stores_t", loc, "replace")
    assert spark.table("dim_stores_t").count() == 1
    with pytest.raises(Exception):
        materialize(df.union(df), "dim_stores_t", loc, "error-if-exists")
    assert spark.table("dim_stores_t").count() == 1


def test_declared_staging_table_selects_by_name(spark, scratch):
    staged = spark.createDataFrame(
        [("P1", "n", "c", " 12.5 ", "x")], "product_id string, product_name string, category string, price string, extra string"
    ).withColumn("load_date", F.lit("2026-01-01").cast("date"))
    write_layer(staged, scratch, "staging", "products", "2026-02-01")
    table = declare_staging_table(spark, scratch, "products", "2026-02-01")
    assert table.columns == ["product_id", "product_name", "category", "price", "load_date"]
    assert dict(table.dtypes)["price"] == "decimal(10,0)"
    assert int(table.first()["price"]) == 13
    assert spark.table("staging_products").count() == 1


def test_register_loads_adds_new_dates(spark, scratch):
    base = os.path.join(scratch, "raw", "stores")
    for d in ("2026-01-01", "2026-01-02"):
        os.makedirs(os.path.join(base, f"load_date={d}"))
        with open(os.path.join(base, f"load_date={d}", "a.csv"), "w") as f:
            f.write("store_id,store_name,city,state,region\nS1,n,c,s,r\n")
    parts = register_loads(spark, "raw_stores_t", base, ["store_id", "store_name", "city", "state", "region"])
    assert sorted(r[0].isoformat() for r in parts.collect()) == ["2026-01-01", "2026-01-02"]
    os.makedirs(os.path.join(base, "load_date=2026-01-03"))
    with open(os.path.join(base, "load_date=2026-01-03", "a.csv"), "w") as f:
        f.write("store_id,store_name,city,state,region\nS2,n,c,s,r\n")
    parts = register_loads(spark, "raw_stores_t", base, ["store_id", "store_name", "city", "state", "region"])
    assert len(parts.collect()) == 3
    assert spark.table("raw_stores_t").where("load_date = '2026-01-03'").count() == 1
