# Every row, name, key and file below is made up for these tests.
import random

from pyspark.sql import functions as F

from tidemark.operators.ordering import with_position


def test_positions_follow_the_order_without_gaps(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randrange(5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(5)
    out = with_position(df, [F.col("v").desc(), F.col("k").asc_nulls_first()], name="pos").collect()
    assert sorted(r["pos"] for r in out) == list(range(1, 501))
    ranked = sorted(out, key=lambda r: r["pos"])
    keys = [(-r["v"], r["k"] is not None, r["k"] or "") for r in ranked]
    assert keys == sorted(keys)


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(f"f{i % 3}", i // 3) for i in range(90)]
    a = with_position(spark.createDataFrame(rows, "f string, n int").repartition(1), ["f", "n"])
    b = with_position(spark.createDataFrame(rows, "f string, n int").repartition(9), ["f", "n"])
    assert sorted(a.collect()) == sorted(b.collect())
