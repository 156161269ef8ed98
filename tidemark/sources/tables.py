"""Tables exported as one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Raw rows of one dataset: header fields as text plus load_date, source_file, line_no."""
    return read_table(spark, root, f"raw_{dataset}")


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of landed raw files."""
    return read_table(spark, root, "landed_files")
