"""Shards fit their limit, and only buckets above it were split."""

from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm.sharding import read_shards, shards, write_shards


def check(rows, limit):
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.n or 0
    for shard, size in sizes.items():
        assert size <= limit or sum(r.shard == shard for r in rows) == 1
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        if shard:  # the bucket that was split to make this one was too large
            assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > limit
    return sizes


def test_limits_hold_even_for_a_hot_key_and_a_huge_row(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 200}", i % 50 or None) for i in range(3000)] + [(5000, "huge", 10_000)]
    df = spark.createDataFrame(rows, "id bigint, host string, n int")
    found = shards(df, F.col("n"), 400, ["host"], ["id"]).collect()
    assert sorted(r.id for r in found) == sorted(r[0] for r in rows)
    check(found, 400)
    together = shards(df.where("host not in ('hot', 'huge')"), F.col("n"), 4000, ["host"], ["id"])
    assert together.groupBy("host").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_one_shard_no_rows_and_equal_rows(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (None, 5)], "id bigint, n int")
    assert [r.shard for r in shards(df, F.col("n"), 100, ["id"], ["id"]).collect()] == [""] * 3
    assert len(shards(df, F.col("n"), 5, ["id"], ["id"]).collect()) == 3
    assert shards(df.limit(0), F.col("n"), 5, ["id"], ["id"]).count() == 0


def test_written_shards_read_back(spark, scratch):
    # Null and repeated ids, a null text and a column that is already named shard.
    df = spark.range(500).withColumn("text", F.repeat(F.lit("x"), (F.col("id") % 40).cast("int"))).withColumn("shard", F.lit(1))
    df = df.union(spark.createDataFrame([(None, "y", 1), (None, "z", 1), (7, "y", 1), (501, None, 1)], "id bigint, text string, shard int"))
    assigned = shards(df, F.length("text"), 1000, ["id"], ["id"])
    write_shards(assigned, f"{scratch}/shards")
    back = read_shards(spark, f"{scratch}/shards", df.schema)
    key = lambda r: (r.id or -1, r.text or "")
    assert sorted(map(key, back.collect())) == sorted(map(key, df.collect()))
    placed = {(r.id, r.shard) for r in assigned.collect()}
    assert {(r.id, r.shard) for r in back.collect()} == placed and len({s for _, s in placed}) > 8
    assert back.groupBy("shard").agg(F.sum(F.length("text")).alias("n")).where("n > 1000").isEmpty()


def test_no_rows_write_no_shards(spark, scratch):
    df = spark.createDataFrame([], "id bigint, text string")
    write_shards(shards(df, F.length("text"), 10, ["id"], ["id"]), f"{scratch}/shards")
    assert read_shards(spark, f"{scratch}/shards", df.schema).count() == 0
