"""Shards of bounded size by extendible hashing.

A row's hash code names its bucket by the first bits. One bucket holds all rows
at first; only a bucket above the limit splits, on its next bit. The directory
of buckets is found from sums over short prefixes, so rows are never moved to
split a bucket, only once to write the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.storage import BROADCAST_ROWS, stored

BITS = 64
STEP = 12


def _code(key: list[str], row: list[str]) -> Column:
    """Hash code of a row: its first 32 bits come from ``key``, the rest from ``row``."""
    first = F.expr(f"shiftleft(bigint(hash({', '.join(f'`{k}`' for k in key)})), 32)")
    return first.bitwiseOR(F.xxhash64(*row).bitwiseAND(F.lit(0xFFFFFFFF)))


def _prefix(depth: Column | int) -> Column:
    """The first ``depth`` bits of ``_code`` as a number; shifts count modulo 64, so 0 needs its own case."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", F.col("_code"), (BITS - depth).cast("int")))


def _directory(df: DataFrame, size: Column, limit: int, key: list[str], row: list[str]) -> list[tuple[int, DataFrame]]:
    """For each step the bits of a cell, and (cell, depth): how many of its bits name the bucket of a cell's rows."""
    rest = stored(df.select(F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), _code(key, row).alias("_code")), "codes")
    found, depth = [], 0
    while True:
        end = min(depth + STEP, BITS)
        rest = rest.withColumn("cell", _prefix(end))
        cells = rest.groupBy("cell").agg(F.sum("size").alias("size"), F.first("_code").alias("_code"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(end)))).withColumn("bucket", _prefix(F.col("depth")))
        sums = levels.groupBy("depth", "bucket").agg(F.sum("size").alias("total"))
        fits = (F.col("total") <= limit) | (F.col("depth") == BITS)  # equal codes cannot be told apart
        directory = levels.join(sums.where(fits), ["depth", "bucket"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        found.append((end, stored(directory, "directory")))
        rest = stored(rest.join(found[-1][1], "cell", "left_anti").drop("cell"), "unplaced")
        if end == BITS or rest.isEmpty():
            return found
        depth = end


def shards(df: DataFrame, size: Column, limit: int, key: list[str], row: list[str]) -> DataFrame:
    """``df`` with ``shard``: the bits of the row's bucket as text. A column named ``shard`` is replaced.

    Rows of one ``key`` stay together as long as they fit, since the first 32 bits
    come from the key. A key above ``limit`` splits by the hash of ``row``, which
    should tell its rows apart. A shard exceeds ``limit`` only if it holds a
    single row, or rows equal in ``row``. A null size counts as 0. If all fits,
    or there is nothing, the one shard is "".

    Rows stay where they are while the directory, which grows with the number of
    shards, has up to ``BROADCAST_ROWS`` cells; a larger one is joined by a shuffle.
    """
    columns, depths = [c for c in df.columns if c.lower() != "shard"], []
    placed = df.withColumn("_code", _code(key, row))
    for end, directory in _directory(df, size, limit, key, row):
        depths.append(f"_depth{end}")
        cells = directory.select(F.col("cell").alias("_cell"), F.col("depth").alias(depths[-1]))
        cells = F.broadcast(cells) if cells.count() <= BROADCAST_ROWS else cells
        placed = placed.join(cells, _prefix(end) == F.col("_cell"), "left").drop("_cell")
    depth = F.coalesce(*depths)
    bits = F.when(depth == 0, "").otherwise(F.lpad(F.bin(_prefix(depth)), depth, F.lit("0")))
    return placed.select(*columns, bits.alias("shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shards`` to one folder ``shard=b<bits>`` per shard; a shard is one task's work."""
    named = sharded.withColumn("shard", F.concat(F.lit("b"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of written shards with ``shard`` as in ``shards``; ``schema`` is that of the rows that were written."""
    fields = [f for f in schema.fields if f.name.lower() != "shard"]
    rows = spark.read.schema(StructType([*fields, StructField("shard", StringType())])).parquet(path)
    return rows.withColumn("shard", F.expr("substring(shard, 2)"))
