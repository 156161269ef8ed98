"""Landed loads as partitions of catalog tables, with a register of what was added.

Under ``location``, ``<dataset>/load_date=D`` holds the rows of one load, and
``register/dataset=<dataset>`` one row for each registered load. A load's rows
are written before its row in the register; a load without that row is written
again, replacing what a stopped call left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.landing import registered_loads

REGISTER = "dataset string, load_date date, file_count bigint, row_count bigint"


def read_register(spark: SparkSession, location: str) -> DataFrame:
    """(dataset, load_date, file_count, row_count) of every registered load."""
    return spark.read.schema(REGISTER).parquet(f"{location.rstrip('/')}/register").select("dataset", "load_date", "file_count", "row_count")


def _registered_dates(spark: SparkSession, location: str, dataset: str) -> set:
    """Registered load dates of a dataset: one per load, however many rows it has."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/register/dataset={dataset}")
    if not base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(base):
        return set()
    return {r["load_date"] for r in read_register(spark, location).where(F.col("dataset") == dataset).select("load_date").collect()}


def register_new_loads(
    spark: SparkSession, table: str, location: str, dataset: str, manifest: DataFrame, rows: DataFrame
) -> list:
    """Add the loads of ``manifest`` that ``location`` has not registered; returns their dates.

    ``manifest`` lists the dataset's landed files and ``rows`` their raw rows with
    ``load_date`` and ``source_file``. A table that a new session's catalog lacks is
    declared again over the same folders.
    """
    location = location.rstrip("/")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "load_date")
    known = spark.catalog.tableExists(table)
    if not known:
        spark.sql(
            f"CREATE TABLE {table} ({columns}, load_date DATE) USING parquet "
            f"PARTITIONED BY (load_date) LOCATION '{location}/{dataset}'"
        )
    done = _registered_dates(spark, location, dataset)
    if done and not known:
        spark.catalog.recoverPartitions(table)
    new = sorted({r["load_date"] for r in manifest.select("load_date").distinct().collect()} - done)
    if not new:
        return new
    # Only the folders of these loads are replaced.
    writer = rows.where(F.col("load_date").isin(new)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("load_date").parquet(f"{location}/{dataset}")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION (load_date = DATE '{d}')" for d in new))
    stored = spark.table(table).where(F.col("load_date").isin(new))
    per_file = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(dataset))
    added = registered_loads(manifest.where(F.col("load_date").isin(new)), per_file)
    added.drop("dataset").coalesce(1).write.mode("append").parquet(f"{location}/register/dataset={dataset}")
    return new
