"""Distributed global ordering.

``with_position`` numbers rows 1..n in a total order without moving them into
one partition: rows are range-partitioned and sorted within partitions, each
row takes its index inside its partition, and a per-partition offset (one row
per partition, so its size is bounded by the partition count) is broadcast back.
The tagged rows are checkpointed first so that both uses see the same
partitioning, even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

_PID = "__tm_pid"
_LOCAL = "__tm_local"
_SIZE = "__tm_size"
_OFFSET = "__tm_offset"


def with_position(
    df: DataFrame, order_by: list[Column | str], name: str = "position"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order, no gaps.

    Rows equal in every ordering column get distinct, arbitrary positions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = df.columns
    pid = F.spark_partition_id()
    tagged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            pid.alias(_PID),
            (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias(_LOCAL),
        )
        .checkpoint(eager=True)
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias(_SIZE))
        .select(_PID, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    )
    return tagged.join(F.broadcast(offsets), _PID).select(
        *columns, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long").alias(name)
    )
