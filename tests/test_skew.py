"""Rows without a key must not meet in one task, and a query reads only its own tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from tidemark.operators.skew import salted_join
from tidemark.plans import validation


@pytest.mark.parametrize("hot", [{}, {"7": 3}])
def test_blank_keys_are_spread(spark, hot):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        key = F.when(F.col("id") % 4 == 0, None).when(F.col("id") % 4 == 1, " ").otherwise((F.col("id") % 1000).cast("string"))
        left = spark.range(40_000).withColumn("k", key)
        right = spark.range(1000).select(F.col("id").cast("string").alias("r"), F.lit(True).alias("hit"))
        joined = salted_join(left, right, "k", "r", "left", hot, F.col("id"))
        assert joined.count() == 40_000 and joined.where("hit").count() == 20_000
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 2 * 40_000 / len(sizes) and len(sizes) > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "query, tables",
    [
        (validation.validate_stores, ["stores"]),
        (validation.validate_products, ["products"]),
        (validation.validate_orders, ["orders", "customers", "stores"]),
    ],
)
def test_validation_reads_only_its_dataset_and_parents(spark, data_dir, scratch, query, tables):
    for t in tables:
        shutil.copy(f"{data_dir}/sf0.001/raw_{t}.parquet", os.path.join(scratch, f"raw_{t}.parquet"))
    assert query(spark, scratch).count() > 0


def test_a_salted_anti_join_keeps_only_unknown_keys(spark):
    rows = spark.createDataFrame([("a", i) for i in range(50)] + [("b", i) for i in range(50)], "k string, i int")
    known = spark.createDataFrame([("a",)], "known string")
    found = salted_join(rows, known, "k", "known", "left_anti", {"a": 4, "b": 3}, F.col("i"))
    assert found.columns == ["k", "i"]
    assert sorted(tuple(r) for r in found.collect()) == [("b", i) for i in range(50)]
