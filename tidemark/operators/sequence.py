"""Numbering the rows of a group, and looking at the row before, without gathering the group.

A plain window per key puts every row of a key into one task. Here a key's rows
are ordered within each of its days (or other parts), and only one row per key
and part is ordered across parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_sequence(df: DataFrame, keys: list[str], part: str, order: list[str], carry: list[str]) -> DataFrame:
    """Add ``number``, from 1, and ``before``, the ``carry`` columns of the row before (NULL for the first).

    Rows of equal ``keys`` are ordered by ``part`` and then by ``order``. Neither
    ``keys`` nor ``part`` may be NULL. ``df`` is read twice, so it should be stored.
    """
    carried = F.struct(*carry)
    cells = df.groupBy(*keys, part).agg(
        F.count(F.lit(1)).alias("__tm_rows"), F.max_by(carried, F.struct(*order)).alias("__tm_last")
    )
    parts = Window.partitionBy(*keys).orderBy(part)
    cells = cells.select(
        *keys,
        part,
        (F.sum("__tm_rows").over(parts) - F.col("__tm_rows")).alias("__tm_base"),
        F.lag("__tm_last").over(parts).alias("__tm_previous"),
    )
    within = Window.partitionBy(*keys, part).orderBy(*order)
    placed = df.withColumn("__tm_place", F.row_number().over(within)).withColumn("before", F.lag(carried).over(within))
    joined = placed.join(cells, [*keys, part])
    before = F.when(F.col("__tm_place") == 1, F.col("__tm_previous")).otherwise(F.col("before"))
    number = F.col("__tm_base") + F.col("__tm_place")
    return joined.select(*df.columns, number.alias("number"), before.alias("before"))
