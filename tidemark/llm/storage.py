"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet and read again: computed once, and safe when an executor is lost."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids``, a stored table with just that column.

    Up to ``BROADCAST_ROWS`` ids (8 MB of integers) are broadcast, so that texts
    stay where they are; more are joined by a shuffle.
    """
    small = ids.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(ids) if small else ids, column, "left_semi")
